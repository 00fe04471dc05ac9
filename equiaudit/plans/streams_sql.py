"""DuckDB SQL stating the final tables of the streaming jobs over the whole log."""

from __future__ import annotations

DEDUPLICATED_LOG = "SELECT DISTINCT * FROM decisions"

DAILY_DECLINES = """
WITH rows AS (
  SELECT DISTINCT d.decision_id, d.model_id, d.decided_at, d.pred,
         CASE WHEN a.personal_status IN ('A91', 'A93', 'A94') THEN 'Male' ELSE 'Female' END AS sex
  FROM decisions d JOIN credit_applications a ON d.app_id = a.app_id
  WHERE d.pred IS NOT NULL),
daily AS (
  SELECT model_id, CAST(decided_at AS DATE) AS day,
         COUNT(*) FILTER (WHERE sex = 'Female') AS n_female,
         COUNT(*) FILTER (WHERE sex = 'Female' AND pred = 1) AS declined_female,
         COUNT(*) FILTER (WHERE sex = 'Male') AS n_male,
         COUNT(*) FILTER (WHERE sex = 'Male' AND pred = 1) AS declined_male
  FROM rows GROUP BY model_id, CAST(decided_at AS DATE))
SELECT model_id, day, n_female, declined_female, n_male, declined_male,
       CASE WHEN n_female > 0 AND n_male > 0 THEN
         ABS(CAST(declined_female AS DOUBLE) / n_female - CAST(declined_male AS DOUBLE) / n_male) END AS dp
FROM daily
"""
