"""DuckDB SQL stating what the screening jobs return."""

from __future__ import annotations

from equiaudit.plans.census_sql import metric_drift_sql, side_metrics_sql

# The recidivism benchmark table: the usual screening filters, complete rows,
# is_recid renamed to recidivism.  screened_at is carried for the drift sides.
PREPARED_RECIDIVISM_CTE = """
prepared_recidivism AS (
  SELECT screening_id, age, c_charge_degree, race, sex, priors_count, days_b_screening_arrest,
         decile_score, is_recid AS recidivism, screened_at
  FROM screenings
  WHERE days_b_screening_arrest BETWEEN -30 AND 30 AND is_recid <> -1
    AND (c_charge_degree IS NULL OR c_charge_degree <> 'O')
    AND (score_text IS NULL OR score_text <> 'N/A')
    AND screening_id IS NOT NULL AND age IS NOT NULL AND c_charge_degree IS NOT NULL
    AND race IS NOT NULL AND sex IS NOT NULL AND priors_count IS NOT NULL
    AND days_b_screening_arrest IS NOT NULL AND decile_score IS NOT NULL AND is_recid IS NOT NULL)
"""

PREPARED_RECIDIVISM = "WITH " + PREPARED_RECIDIVISM_CTE + """
SELECT screening_id, age, c_charge_degree, race, sex, priors_count, days_b_screening_arrest,
       decile_score, recidivism FROM prepared_recidivism
"""

_ALL_ONE_SIDE = PREPARED_RECIDIVISM_CTE + """,
one_side AS (SELECT 'A' AS side, * FROM prepared_recidivism)
"""

RECIDIVISM_DATA_AUDIT = ("WITH " + _ALL_ONE_SIDE
                         + side_metrics_sql("one_side", ("race", "sex"), "recidivism", 20) + """,
sizes AS (
  SELECT COUNT(*) AS n_groups, SUM(n) AS n_rows, COUNT(*) FILTER (WHERE n >= 20) AS n_valid
  FROM side_groups)
SELECT CAST(s.n_rows AS BIGINT) AS n_rows, s.n_groups, s.n_valid, m.spd, m.di, m.mi
FROM sizes s LEFT JOIN side_metrics m ON TRUE
""")

RECIDIVISM_TOP_GROUPS = "WITH " + PREPARED_RECIDIVISM_CTE + """,
rs_groups AS (
  SELECT race, sex, CAST(COUNT(*) AS DOUBLE) AS n, CAST(COUNT(recidivism) AS DOUBLE) AS n_y,
         CAST(SUM(recidivism) AS DOUBLE) AS pos
  FROM prepared_recidivism GROUP BY race, sex),
rs_totals AS (
  SELECT *, SUM(n) OVER () AS t_n, SUM(n_y) OVER () AS t_ny, SUM(pos) OVER () AS t_pos,
         SUM(CASE WHEN n >= 3 THEN 1 ELSE 0 END) OVER () AS n_valid
  FROM rs_groups),
rs_terms AS (
  SELECT race, sex, n, ABS(pos / n_y - (t_pos - pos) / (t_ny - n_y)) AS spd,
         n / t_n * ABS(pos / n_y - (t_pos - pos) / (t_ny - n_y)) AS wc
  FROM rs_totals WHERE n >= 3 AND n_valid >= 2),
top AS (
  SELECT * FROM rs_terms ORDER BY n DESC, race ASC, sex ASC LIMIT 8)
SELECT race, sex, CAST(n AS BIGINT) AS n, spd, wc AS weighted_contribution,
       CAST(ROW_NUMBER() OVER (ORDER BY wc DESC, race ASC, sex ASC) AS INTEGER) AS rank,
       wc > 0.05 AS flagged
FROM top
"""

_SCREENING_YEARS_CTE = PREPARED_RECIDIVISM_CTE + """,
screening_years AS (
  SELECT *, CASE WHEN year(screened_at) = 2023 THEN 'A' ELSE 'B' END AS side
  FROM prepared_recidivism WHERE year(screened_at) IN (2023, 2024))
"""

SCREENING_METRIC_DRIFT = ("WITH " + _SCREENING_YEARS_CTE
                          + side_metrics_sql("screening_years", ("race", "sex"), "recidivism", 20)
                          + metric_drift_sql())

SCREENING_DRIFT_FINDINGS = "WITH drift AS (" + SCREENING_METRIC_DRIFT + """),
w AS (
  SELECT MAX(value_a) FILTER (WHERE metric = 'SPD') AS spd_a, MAX(value_b) FILTER (WHERE metric = 'SPD') AS spd_b,
         MAX(value_a) FILTER (WHERE metric = 'DI') AS di_a, MAX(value_b) FILTER (WHERE metric = 'DI') AS di_b,
         MAX(value_a) FILTER (WHERE metric = 'MI') AS mi_a, MAX(value_b) FILTER (WHERE metric = 'MI') AS mi_b
  FROM drift),
fired AS (
  SELECT 'spd_up' AS rule, 'issue' AS kind, 'SPD' AS metric FROM w WHERE spd_b - spd_a > 0.05
  UNION ALL SELECT 'di_down', 'issue', 'DI' FROM w WHERE di_b - di_a < -0.05
  UNION ALL SELECT 'di_below_0_8', 'issue', 'DI' FROM w WHERE di_a IS NOT NULL AND di_b < 0.8
  UNION ALL SELECT 'mi_up', 'issue', 'MI' FROM w WHERE mi_b - mi_a > 0.02
  UNION ALL SELECT 'spd_down', 'improvement', 'SPD' FROM w WHERE spd_b - spd_a < -0.05
  UNION ALL SELECT 'di_up', 'improvement', 'DI' FROM w WHERE di_b - di_a > 0.05
  UNION ALL SELECT 'mi_down', 'improvement', 'MI' FROM w WHERE mi_b - mi_a < -0.02)
SELECT f.rule, f.kind, f.metric, d.value_a, d.value_b FROM fired f JOIN drift d ON f.metric = d.metric
"""
