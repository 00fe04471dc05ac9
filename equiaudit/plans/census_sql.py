"""DuckDB SQL stating what the census jobs return.

Each constant is a complete query over views named after the stored tables;
the tests run it next to the Spark job and compare the rows.
"""

from __future__ import annotations

# The income benchmark table: trimmed text, '?' as null, complete rows only,
# income 1 for '>50K' with one optional trailing period.
PREPARED_INCOME_CTE = r"""
cleaned_census AS (
  SELECT record_id, survey_year, age, NULLIF(TRIM(workclass), '?') AS workclass, fnlwgt,
         NULLIF(TRIM(education), '?') AS education, education_num,
         NULLIF(TRIM(marital_status), '?') AS marital_status,
         NULLIF(TRIM(occupation), '?') AS occupation, NULLIF(TRIM(relationship), '?') AS relationship,
         NULLIF(TRIM(race), '?') AS race, NULLIF(TRIM(sex), '?') AS sex,
         capital_gain, capital_loss, hours_per_week,
         NULLIF(TRIM(native_country), '?') AS native_country, NULLIF(TRIM(income), '?') AS income
  FROM census_records),
prepared_income AS (
  SELECT record_id, survey_year, age, education_num, occupation, relationship, race, sex,
         capital_gain, capital_loss, hours_per_week, native_country,
         CAST(CASE WHEN regexp_replace(income, '\.$', '') = '>50K' THEN 1 ELSE 0 END AS INTEGER) AS income
  FROM cleaned_census
  WHERE age IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL AND education IS NOT NULL
    AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL
    AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
    AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL
    AND native_country IS NOT NULL AND income IS NOT NULL)
"""

PREPARED_INCOME = "WITH " + PREPARED_INCOME_CTE + "SELECT * FROM prepared_income"

INCOME_RATES_BY_RACE = "WITH " + PREPARED_INCOME_CTE + """
SELECT race, COUNT(*) AS n, AVG(CAST(income AS DOUBLE)) AS rate
FROM prepared_income WHERE race IS NOT NULL GROUP BY race
"""

_RACE_PARITY_CTE = PREPARED_INCOME_CTE + """,
race_groups AS (
  SELECT race, COUNT(*) AS n, CAST(COUNT(income) AS DOUBLE) AS n_y, CAST(SUM(income) AS DOUBLE) AS pos
  FROM prepared_income GROUP BY race),
valid_races AS (
  SELECT *, SUM(n_y) OVER () AS v_ny, SUM(pos) OVER () AS v_pos, COUNT(*) OVER () AS n_valid
  FROM race_groups WHERE n >= 10),
race_gaps AS (
  SELECT *, pos / n_y AS p, (v_pos - pos) / (v_ny - n_y) AS q FROM valid_races)
"""

INCOME_PARITY_BY_RACE = "WITH " + _RACE_PARITY_CTE + """
SELECT CASE WHEN MAX(n_valid) >= 2 THEN
         FIRST(q - p ORDER BY ROUND(ABS(q - p), 12) DESC, n DESC, race DESC) END AS spd,
       CASE WHEN MAX(n_valid) >= 2 THEN
         FIRST(race ORDER BY ROUND(ABS(q - p), 12) DESC, n DESC, race DESC) END AS group_label,
       CAST(COALESCE(MAX(n_valid), 0) AS INTEGER) AS n_valid
FROM race_gaps
"""

INCOME_IMPACT_BY_RACE = "WITH " + _RACE_PARITY_CTE + """
SELECT CASE WHEN MAX(n_valid) >= 2 THEN MIN(CASE WHEN q > 0 THEN p / q END) END AS di,
       CAST(COALESCE(MAX(n_valid), 0) AS INTEGER) AS n_valid
FROM race_gaps
"""

INCOME_MUTUAL_INFORMATION = "WITH " + PREPARED_INCOME_CTE + """,
cells AS (SELECT sex, race, income, CAST(COUNT(*) AS DOUBLE) AS n FROM prepared_income GROUP BY ALL),
by_sex AS (SELECT sex AS a, income, SUM(n) AS n FROM cells GROUP BY ALL),
by_race AS (SELECT race AS a, income, SUM(n) AS n FROM cells GROUP BY ALL),
by_pair AS (SELECT sex || '|' || race AS a, income, n FROM cells)
SELECT 'sex' AS feature, SUM(n / tot * LN(n * tot / (na * nb))) AS mi FROM (
  SELECT n, SUM(n) OVER () AS tot, SUM(n) OVER (PARTITION BY a) AS na,
         SUM(n) OVER (PARTITION BY income) AS nb FROM by_sex)
UNION ALL
SELECT 'race', SUM(n / tot * LN(n * tot / (na * nb))) FROM (
  SELECT n, SUM(n) OVER () AS tot, SUM(n) OVER (PARTITION BY a) AS na,
         SUM(n) OVER (PARTITION BY income) AS nb FROM by_race)
UNION ALL
SELECT 'sex_race', SUM(n / tot * LN(n * tot / (na * nb))) FROM (
  SELECT n, SUM(n) OVER () AS tot, SUM(n) OVER (PARTITION BY a) AS na,
         SUM(n) OVER (PARTITION BY income) AS nb FROM by_pair)
"""

_IFS_TERMS_CTE = PREPARED_INCOME_CTE + """,
sr_groups AS (
  SELECT sex, race, CAST(COUNT(*) AS DOUBLE) AS n, CAST(COUNT(income) AS DOUBLE) AS n_y,
         CAST(SUM(income) AS DOUBLE) AS pos
  FROM prepared_income GROUP BY sex, race),
sr_totals AS (
  SELECT *, SUM(n) OVER () AS t_n, SUM(n_y) OVER () AS t_ny, SUM(pos) OVER () AS t_pos,
         SUM(CASE WHEN n >= 10 THEN 1 ELSE 0 END) OVER () AS n_valid
  FROM sr_groups),
ifs_terms AS (
  SELECT *, n >= 10 AS valid, pos / n_y AS p, (t_pos - pos) / (t_ny - n_y) AS q,
         n / t_n AS w, n / t_n * ABS(pos / n_y - (t_pos - pos) / (t_ny - n_y)) AS wc
  FROM sr_totals)
"""

INCOME_IFS = "WITH " + _IFS_TERMS_CTE + """
SELECT CASE WHEN MAX(n_valid) >= 2 THEN
         GREATEST(0.0, LEAST(1.0, 1 - SUM(CASE WHEN valid THEN wc END))) END AS ifs,
       CASE WHEN MAX(n_valid) >= 2 THEN SUM(CASE WHEN valid THEN wc END) END AS weighted_bias,
       CAST(CASE WHEN MAX(n_valid) >= 2 THEN MAX(n_valid) ELSE 0 END AS INTEGER) AS n_subgroups,
       CAST(COUNT(*) - MAX(n_valid) AS INTEGER) AS n_excluded
FROM ifs_terms
"""

INCOME_IFS_BREAKDOWN = "WITH " + _IFS_TERMS_CTE + """
SELECT sex, race, CAST(n AS BIGINT) AS n,
       CASE WHEN valid THEN p END AS positive_rate,
       CASE WHEN valid THEN ABS(p - q) END AS spd,
       CASE WHEN valid THEN w END AS population_weight,
       CASE WHEN valid THEN wc END AS weighted_contribution,
       NOT valid AS excluded
FROM ifs_terms WHERE NOT valid OR n_valid >= 2
"""

INCOME_IMPACT_VS_BEST = "WITH " + PREPARED_INCOME_CTE + """,
rates AS (SELECT race, COUNT(*) AS n, AVG(CAST(income AS DOUBLE)) AS rate
          FROM prepared_income WHERE race IS NOT NULL GROUP BY race),
ratios AS (SELECT *, CASE WHEN MAX(rate) OVER () > 0 THEN rate / MAX(rate) OVER () END AS ratio FROM rates)
SELECT race, n, rate, ratio, CASE WHEN ratio IS NOT NULL THEN ratio < 0.8 END AS flagged FROM ratios
"""

INCOME_GROUP_COUNTS_BY_RACE = "WITH " + PREPARED_INCOME_CTE + """
SELECT race, COUNT(*) AS n,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, race ASC) AS INTEGER) AS rank
FROM prepared_income WHERE race IS NOT NULL GROUP BY race
"""

INCOME_ROWS_IN_LARGE_GROUPS = "WITH " + PREPARED_INCOME_CTE + """
SELECT record_id, sex, race, income FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY sex, race) AS group_n FROM prepared_income)
WHERE group_n >= 20
"""

INCOME_REWEIGHING = "WITH " + PREPARED_INCOME_CTE + """,
cells AS (SELECT sex, race, income, COUNT(*) AS n FROM prepared_income GROUP BY ALL)
SELECT sex, race, income, n,
       (CAST(SUM(n) OVER (PARTITION BY sex, race) AS DOUBLE) / CAST(SUM(n) OVER () AS DOUBLE))
       * (CAST(SUM(n) OVER (PARTITION BY income) AS DOUBLE) / CAST(SUM(n) OVER () AS DOUBLE))
       / (CAST(n AS DOUBLE) / CAST(SUM(n) OVER () AS DOUBLE)) AS weight
FROM cells
"""

CENSUS_GROUP_LABELS = """
SELECT record_id, sex AS sex_value, race AS race_value,
       COALESCE(sex, 'nan') || '_' || COALESCE(race, 'nan') AS group_label
FROM census_records
"""

_WAVES_CTE = PREPARED_INCOME_CTE + """,
waves AS (
  SELECT *, CASE WHEN survey_year = 2023 THEN 'A' WHEN survey_year = 2024 THEN 'B' END AS side
  FROM prepared_income WHERE survey_year IN (2023, 2024))
"""

WAVE_REPRESENTATION_SHIFT = "WITH " + _WAVES_CTE + """,
counts AS (
  SELECT sex, race, COUNT(*) FILTER (WHERE side = 'A') AS n_a, COUNT(*) FILTER (WHERE side = 'B') AS n_b
  FROM waves GROUP BY sex, race),
pcts AS (
  SELECT *, COALESCE(CAST(100 AS DOUBLE) * n_a / NULLIF(SUM(n_a) OVER (), 0), 0) AS pa,
            COALESCE(CAST(100 AS DOUBLE) * n_b / NULLIF(SUM(n_b) OVER (), 0), 0) AS pb
  FROM counts)
SELECT sex, race, n_a, n_b, ROUND(pa, 2) AS pct_a, ROUND(pb, 2) AS pct_b, ROUND(pb - pa, 2) AS shift FROM pcts
"""

WAVE_OUTCOME_RATE_SHIFT = "WITH " + _WAVES_CTE + """
SELECT race, AVG(CAST(income AS DOUBLE)) FILTER (WHERE side = 'A') AS rate_a,
       AVG(CAST(income AS DOUBLE)) FILTER (WHERE side = 'B') AS rate_b
FROM waves WHERE race IS NOT NULL GROUP BY race
"""


def side_metrics_sql(source: str, groups: tuple[str, ...], outcome: str, floor: int) -> str:
    """CTEs ending in ``side_metrics(side, spd, di, mi)`` for a tagged source view."""
    g = ", ".join(groups)
    tie = ", ".join(f"{c} DESC" for c in groups)
    return f""",
side_cells AS (
  SELECT side, {g}, {outcome} AS yv, CAST(COUNT(*) AS DOUBLE) AS n FROM {source} GROUP BY ALL),
side_groups AS (
  SELECT side, {g}, SUM(n) AS n, SUM(CASE WHEN yv IS NOT NULL THEN n ELSE 0 END) AS n_y,
         SUM(CAST(yv AS DOUBLE) * n) AS pos
  FROM side_cells GROUP BY ALL),
side_valid AS (
  SELECT *, SUM(n_y) OVER (PARTITION BY side) AS v_ny, SUM(pos) OVER (PARTITION BY side) AS v_pos,
         COUNT(*) OVER (PARTITION BY side) AS n_valid
  FROM side_groups WHERE n >= {floor}),
side_gaps AS (SELECT *, pos / n_y AS p, (v_pos - pos) / (v_ny - n_y) AS q FROM side_valid),
side_parity AS (
  SELECT side, CASE WHEN MAX(n_valid) >= 2 THEN
           FIRST(q - p ORDER BY ROUND(ABS(q - p), 12) DESC, n DESC, {tie}) END AS spd,
         CASE WHEN MAX(n_valid) >= 2 THEN MIN(CASE WHEN q > 0 THEN p / q END) END AS di
  FROM side_gaps GROUP BY side),
side_mi AS (
  SELECT side, SUM(n / tot * LN(n * tot / (na * nb))) AS mi FROM (
    SELECT side, n, SUM(n) OVER (PARTITION BY side) AS tot,
           SUM(n) OVER (PARTITION BY side, {g}) AS na, SUM(n) OVER (PARTITION BY side, yv) AS nb
    FROM side_cells) GROUP BY side),
side_metrics AS (
  SELECT m.side, p.spd, p.di, m.mi FROM side_mi m LEFT JOIN side_parity p ON m.side = p.side)
"""


def metric_drift_sql() -> str:
    """Final SELECT turning ``side_metrics`` into one row per metric with status."""
    return """,
metric_values AS (
  SELECT 'SPD' AS metric, MAX(spd) FILTER (WHERE side = 'A') AS value_a, MAX(spd) FILTER (WHERE side = 'B') AS value_b FROM side_metrics
  UNION ALL
  SELECT 'DI', MAX(di) FILTER (WHERE side = 'A'), MAX(di) FILTER (WHERE side = 'B') FROM side_metrics
  UNION ALL
  SELECT 'MI', MAX(mi) FILTER (WHERE side = 'A'), MAX(mi) FILTER (WHERE side = 'B') FROM side_metrics)
SELECT metric, value_a, value_b, value_b - value_a AS delta,
       CASE WHEN value_a IS NULL OR value_b IS NULL THEN NULL
            WHEN ABS(value_b - value_a) < 0.005 THEN 'no change'
            WHEN metric = 'DI' AND value_b - value_a > 0 THEN 'better'
            WHEN metric <> 'DI' AND value_b - value_a < 0 THEN 'better'
            ELSE 'worse' END AS status
FROM metric_values
"""


WAVE_METRIC_DRIFT = ("WITH " + _WAVES_CTE + side_metrics_sql("waves", ("sex", "race"), "income", 20)
                     + metric_drift_sql())

WAVE_FAIRNESS_PROFILE = ("WITH " + _WAVES_CTE + side_metrics_sql("waves", ("sex", "race"), "income", 20) + """
SELECT s.side,
       GREATEST(0.0, 1 - COALESCE(m.spd, 0.0)) AS parity,
       LEAST(1.0, COALESCE(m.di, 0.0)) AS impact,
       GREATEST(0.0, 1 - LEAST(1.0, COALESCE(m.mi, 0.0))) AS independence,
       CASE WHEN m.di IS NULL THEN 0.0 ELSE GREATEST(0.0, 1 - m.di) END AS di_gap
FROM (SELECT 'A' AS side UNION ALL SELECT 'B') s LEFT JOIN side_metrics m ON s.side = m.side
""")
