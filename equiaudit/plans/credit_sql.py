"""DuckDB SQL stating what the credit jobs return."""

from __future__ import annotations

# The credit benchmark table: known outcome, bad-risk flag, derived age group
# and sex, complete rows only.
PREPARED_CREDIT_CTE = """
prepared_credit AS (
  SELECT * FROM (
    SELECT app_id, branch_id, duration, credit_amount, installment_rate, residence_since, age,
           CASE WHEN age IS NULL THEN NULL WHEN age >= 25 THEN 'old' ELSE 'young' END AS age_group,
           CASE WHEN personal_status IN ('A91', 'A93', 'A94') THEN 'Male' ELSE 'Female' END AS sex,
           existing_credits,
           CAST(CASE WHEN credit_risk = 2 THEN 1 ELSE 0 END AS INTEGER) AS credit_risk
    FROM credit_applications WHERE credit_risk IS NOT NULL)
  WHERE app_id IS NOT NULL AND branch_id IS NOT NULL AND duration IS NOT NULL
    AND credit_amount IS NOT NULL AND installment_rate IS NOT NULL AND residence_since IS NOT NULL
    AND age IS NOT NULL AND age_group IS NOT NULL AND sex IS NOT NULL
    AND existing_credits IS NOT NULL AND credit_risk IS NOT NULL)
"""

PREPARED_CREDIT = "WITH " + PREPARED_CREDIT_CTE + "SELECT * FROM prepared_credit"

COMPLETE_APPLICATIONS = """
SELECT app_id, applied_at, branch_id, personal_status, age, credit_risk, savings
FROM credit_applications
WHERE credit_risk IS NOT NULL AND personal_status IS NOT NULL AND age IS NOT NULL
"""


def _marginal(col: str) -> str:
    return f"""
SELECT '{col}' AS feature, 'Marginal' AS type, ROUND(p.spd, 4) AS spd, ROUND(p.di, 4) AS di,
       ROUND(m.mi, 4) AS mi, CAST(NULL AS DOUBLE) AS ifs
FROM (
  SELECT CASE WHEN MAX(n_valid) >= 2 THEN
           FIRST(q - p ORDER BY ROUND(ABS(q - p), 12) DESC, n DESC, g DESC) END AS spd,
         CASE WHEN MAX(n_valid) >= 2 THEN MIN(CASE WHEN q > 0 THEN p / q END) END AS di
  FROM (
    SELECT *, pos / n_y AS p, (v_pos - pos) / (v_ny - n_y) AS q FROM (
      SELECT *, SUM(n_y) OVER () AS v_ny, SUM(pos) OVER () AS v_pos, COUNT(*) OVER () AS n_valid
      FROM (SELECT {col} AS g, SUM(n) AS n, SUM(n) AS n_y, SUM(CAST(credit_risk AS DOUBLE) * n) AS pos
            FROM cells GROUP BY {col})
      WHERE n >= 10))) p,
(
  SELECT SUM(n / tot * LN(n * tot / (na * nb))) AS mi FROM (
    SELECT n, SUM(n) OVER () AS tot, SUM(n) OVER (PARTITION BY g) AS na,
           SUM(n) OVER (PARTITION BY credit_risk) AS nb
    FROM (SELECT {col} AS g, credit_risk, SUM(n) AS n FROM cells GROUP BY ALL))) m
"""


CREDIT_COMPARE_METRICS = "WITH " + PREPARED_CREDIT_CTE + """,
cells AS (SELECT age_group, sex, credit_risk, CAST(COUNT(*) AS DOUBLE) AS n FROM prepared_credit GROUP BY ALL),
ifs_groups AS (
  SELECT age_group, sex, SUM(n) AS n, SUM(CAST(credit_risk AS DOUBLE) * n) AS pos FROM cells GROUP BY ALL),
ifs_totals AS (
  SELECT *, SUM(n) OVER () AS t_n, SUM(pos) OVER () AS t_pos,
         SUM(CASE WHEN n >= 10 THEN 1 ELSE 0 END) OVER () AS n_valid FROM ifs_groups)
""" + _marginal("age_group") + "UNION ALL" + _marginal("sex") + """
UNION ALL
SELECT 'age_group × sex', 'Intersectional (IFS)', NULL, NULL, NULL,
       ROUND(CASE WHEN MAX(n_valid) >= 2 THEN GREATEST(0.0, LEAST(1.0, 1 - SUM(
         CASE WHEN n >= 10 THEN n / t_n * ABS(pos / n - (t_pos - pos) / (t_n - n)) END))) END, 4)
FROM ifs_totals
"""
