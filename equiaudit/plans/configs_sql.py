"""DuckDB SQL stating what the configured audits return for the stored settings."""

from __future__ import annotations

from equiaudit.plans.census_sql import PREPARED_INCOME_CTE
from equiaudit.plans.credit_sql import PREPARED_CREDIT_CTE
from equiaudit.plans.decisions_sql import AUDITED_CTE
from equiaudit.plans.screenings_sql import PREPARED_RECIDIVISM_CTE

CONFIG_AUDIT = ("WITH " + PREPARED_INCOME_CTE + "," + PREPARED_RECIDIVISM_CTE + "," + PREPARED_CREDIT_CTE
                + "," + AUDITED_CTE + """,
src AS (
  SELECT 'income_sex_race' AS config_id, sex AS g1, race AS g2, income AS y FROM prepared_income
  UNION ALL SELECT 'recidivism_race_sex', race, sex, recidivism FROM prepared_recidivism
  UNION ALL SELECT 'credit_age_sex', age_group, sex, credit_risk FROM prepared_credit
  UNION ALL SELECT 'credit_branch', branch_id, NULL, credit_risk FROM prepared_credit
  UNION ALL SELECT 'decisions_age_sex', age_group, sex, pred FROM audited
  UNION ALL SELECT 'income_country', native_country, NULL, income FROM prepared_income),
cells AS (
  SELECT s.config_id, g1, g2, y, CAST(COUNT(*) AS DOUBLE) AS n
  FROM src s GROUP BY s.config_id, g1, g2, y),
grp AS (
  SELECT c.config_id, g1, g2, SUM(n) AS n, SUM(CASE WHEN y IS NOT NULL THEN n ELSE 0 END) AS n_y,
         SUM(CAST(y AS DOUBLE) * n) AS pos, ANY_VALUE(a.min_group_size) AS min_n,
         ANY_VALUE(a.ifs_min_group_size) AS ifs_n
  FROM cells c JOIN audit_configs a ON a.config_id = c.config_id GROUP BY c.config_id, g1, g2),
valid AS (
  SELECT *, SUM(n_y) OVER (PARTITION BY config_id) AS v_ny, SUM(pos) OVER (PARTITION BY config_id) AS v_pos,
         COUNT(*) OVER (PARTITION BY config_id) AS n_valid
  FROM grp WHERE n >= min_n),
gaps AS (SELECT *, pos / n_y AS p, (v_pos - pos) / (v_ny - n_y) AS q FROM valid),
parity AS (
  SELECT config_id, MAX(n_valid) AS n_valid,
         CASE WHEN MAX(n_valid) >= 2 THEN FIRST(q - p ORDER BY ROUND(ABS(q - p), 12) DESC, n DESC,
                                                 g1 DESC NULLS LAST, g2 DESC NULLS LAST) END AS spd,
         CASE WHEN MAX(n_valid) >= 2 THEN MIN(CASE WHEN q > 0 THEN p / q END) END AS di
  FROM gaps GROUP BY config_id),
mi AS (
  SELECT config_id, SUM(n / tot * LN(n * tot / (na * nb))) AS mi FROM (
    SELECT config_id, n, SUM(n) OVER (PARTITION BY config_id) AS tot,
           SUM(n) OVER (PARTITION BY config_id, g1, g2) AS na, SUM(n) OVER (PARTITION BY config_id, y) AS nb
    FROM cells) GROUP BY config_id),
ifs_t AS (
  SELECT *, SUM(n) OVER (PARTITION BY config_id) AS t_n, SUM(n_y) OVER (PARTITION BY config_id) AS t_ny,
         SUM(pos) OVER (PARTITION BY config_id) AS t_pos,
         SUM(CASE WHEN n >= ifs_n THEN 1 ELSE 0 END) OVER (PARTITION BY config_id) AS n_ifs
  FROM grp),
ifs AS (
  SELECT config_id, CAST(SUM(n) AS BIGINT) AS n_rows, COUNT(*) AS n_groups,
         CASE WHEN MAX(n_ifs) >= 2 THEN GREATEST(0.0, LEAST(1.0, 1 - SUM(CASE WHEN n >= ifs_n THEN
           n / t_n * ABS(pos / n_y - (t_pos - pos) / (t_ny - n_y)) END))) END AS ifs
  FROM ifs_t GROUP BY config_id)
SELECT i.config_id, i.n_rows, i.n_groups, COALESCE(p.n_valid, 0) AS n_valid, p.spd, p.di, m.mi, i.ifs
FROM ifs i LEFT JOIN parity p ON p.config_id = i.config_id LEFT JOIN mi m ON m.config_id = i.config_id
""")
