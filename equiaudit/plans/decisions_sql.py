"""DuckDB SQL stating what the decision-log jobs return."""

from __future__ import annotations

# The audited decision table: distinct decisions with a known application
# outcome and age, and a non-null pred.
AUDITED_CTE = """
audited AS (
  SELECT DISTINCT d.decision_id, d.app_id, d.model_id, d.branch_id, d.decided_at, d.score, d.pred,
         CAST(CASE WHEN a.credit_risk = 2 THEN 1 ELSE 0 END AS INTEGER) AS y,
         CASE WHEN a.age >= 25 THEN 'old' ELSE 'young' END AS age_group,
         CASE WHEN a.personal_status IN ('A91', 'A93', 'A94') THEN 'Male' ELSE 'Female' END AS sex
  FROM decisions d JOIN credit_applications a ON d.app_id = a.app_id
  WHERE d.pred IS NOT NULL AND a.credit_risk IS NOT NULL AND a.age IS NOT NULL)
"""

AUDITED_DECISIONS = "WITH " + AUDITED_CTE + "SELECT * FROM audited"

# Confusion counts and rates per model and (sex, age_group) group.
_GROUP_PERF_CTE = AUDITED_CTE + """,
group_perf AS (
  SELECT model_id, sex, age_group, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE y = 1) AS n_pos,
         COUNT(*) FILTER (WHERE y = 1 AND pred = 1) AS tp,
         COUNT(*) FILTER (WHERE pred = 1) AS n_sel,
         COUNT(*) FILTER (WHERE pred = y) AS correct,
         CAST(COUNT(*) FILTER (WHERE pred = y) AS DOUBLE) / COUNT(*) AS accuracy,
         COALESCE(CAST(COUNT(*) FILTER (WHERE y = 1 AND pred = 1) AS DOUBLE)
                  / NULLIF(COUNT(*) FILTER (WHERE y = 1), 0), 0.0) AS recall,
         CAST(COUNT(*) FILTER (WHERE pred = 1) AS DOUBLE) / COUNT(*) AS selection_rate
  FROM audited GROUP BY model_id, sex, age_group)
"""

MODEL_GROUP_AUDIT = "WITH " + _GROUP_PERF_CTE + """
SELECT model_id, CAST(SUM(n) AS BIGINT) AS n_rows, CAST(COUNT(*) AS INTEGER) AS n_groups,
       CAST(SUM(correct) AS DOUBLE) / SUM(n) AS accuracy,
       CAST(SUM(n_sel) AS DOUBLE) / SUM(n) AS selection_rate,
       MAX(selection_rate) - MIN(selection_rate) AS dp,
       MAX(recall) - MIN(recall) AS eo
FROM group_perf GROUP BY model_id
"""

GROUP_PERFORMANCE_M03 = "WITH " + _GROUP_PERF_CTE + """
SELECT sex, age_group, n, n_pos, accuracy, recall, selection_rate FROM group_perf WHERE model_id = 'm03'
"""

DEMOGRAPHIC_PARITY_BY_MODEL = "WITH " + _GROUP_PERF_CTE + """
SELECT model_id, MAX(selection_rate) - MIN(selection_rate) AS dp, CAST(COUNT(*) AS INTEGER) AS n_groups
FROM group_perf GROUP BY model_id
"""

EQUAL_OPPORTUNITY_BY_MODEL = "WITH " + _GROUP_PERF_CTE + """
SELECT model_id, MAX(recall) - MIN(recall) AS eo, MIN(n_pos) AS min_pos FROM group_perf GROUP BY model_id
"""

MODEL_AUDIT_WITH_FLOOR = "WITH " + _GROUP_PERF_CTE + """,
kept AS (
  SELECT model_id, SUM(n) AS n_kept, COUNT(*) AS n_groups,
         CAST(SUM(correct) AS DOUBLE) / SUM(n) AS accuracy,
         MAX(selection_rate) - MIN(selection_rate) AS dp, MAX(recall) - MIN(recall) AS eo
  FROM group_perf WHERE n >= 20 GROUP BY model_id),
models AS (SELECT DISTINCT model_id FROM group_perf)
SELECT m.model_id,
       CASE WHEN COALESCE(k.n_groups, 0) >= 2 THEN CAST(k.n_kept AS BIGINT) END AS n_kept,
       CAST(COALESCE(k.n_groups, 0) AS INTEGER) AS n_groups,
       CASE WHEN COALESCE(k.n_groups, 0) >= 2 THEN k.accuracy END AS accuracy,
       CASE WHEN COALESCE(k.n_groups, 0) >= 2 THEN k.dp END AS dp,
       CASE WHEN COALESCE(k.n_groups, 0) >= 2 THEN k.eo END AS eo,
       CASE WHEN COALESCE(k.n_groups, 0) < 2 THEN 'fewer than 2 groups' END AS error
FROM models m LEFT JOIN kept k ON m.model_id = k.model_id
"""

CLASSIFICATION_METRICS_BY_MODEL = "WITH " + AUDITED_CTE + """,
c AS (
  SELECT model_id, COUNT(*) AS n_rows,
         CAST(COUNT(*) FILTER (WHERE y = 1 AND pred = 1) AS DOUBLE) AS tp,
         CAST(COUNT(*) FILTER (WHERE y = 0 AND pred = 1) AS DOUBLE) AS fp,
         CAST(COUNT(*) FILTER (WHERE y = 1 AND pred <> 1) AS DOUBLE) AS fn,
         CAST(COUNT(*) FILTER (WHERE y = 0 AND pred <> 1) AS DOUBLE) AS tn,
         CAST(COUNT(*) FILTER (WHERE pred = y) AS DOUBLE) AS correct,
         CAST(COUNT(*) FILTER (WHERE y = 1) AS DOUBLE) AS n1,
         CAST(COUNT(*) FILTER (WHERE y = 0) AS DOUBLE) AS n0
  FROM audited GROUP BY model_id),
f AS (
  SELECT *, correct / n_rows AS accuracy,
         (n1 * COALESCE(2 * tp / NULLIF(2 * tp + fp + fn, 0), 0.0)
          + n0 * COALESCE(2 * tn / NULLIF(2 * tn + fn + fp, 0), 0.0)) / (n1 + n0) AS f1_weighted
  FROM c)
SELECT model_id, n_rows, accuracy, f1_weighted, (accuracy + f1_weighted) / 2 AS score FROM f
"""

SCORE_REGRESSION_METRICS = "WITH " + AUDITED_CTE + """,
r AS (
  SELECT model_id, COUNT(*) AS n_rows, SUM((score - y) * (score - y)) AS sse,
         VAR_POP(CAST(y AS DOUBLE)) * COUNT(*) AS sst
  FROM audited WHERE score IS NOT NULL GROUP BY model_id)
SELECT model_id, n_rows, CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2, SQRT(sse / n_rows) AS rmse FROM r
"""

MODEL_PREDICTION_IFS = "WITH " + AUDITED_CTE + """,
g AS (
  SELECT model_id, sex, age_group, CAST(COUNT(*) AS DOUBLE) AS n, CAST(SUM(pred) AS DOUBLE) AS pos
  FROM audited GROUP BY ALL),
t AS (
  SELECT *, SUM(n) OVER (PARTITION BY model_id) AS t_n, SUM(pos) OVER (PARTITION BY model_id) AS t_pos,
         SUM(CASE WHEN n >= 10 THEN 1 ELSE 0 END) OVER (PARTITION BY model_id) AS n_valid
  FROM g)
SELECT model_id, CAST(SUM(n) AS BIGINT) AS n_rows,
       CASE WHEN MAX(n_valid) >= 2 THEN GREATEST(0.0, LEAST(1.0, 1 - SUM(
         CASE WHEN n >= 10 THEN n / t_n * ABS(pos / n - (t_pos - pos) / (t_n - n)) END))) END AS ifs,
       CASE WHEN MAX(n_valid) >= 2 THEN SUM(
         CASE WHEN n >= 10 THEN n / t_n * ABS(pos / n - (t_pos - pos) / (t_n - n)) END) END AS weighted_bias,
       CAST(CASE WHEN MAX(n_valid) >= 2 THEN MAX(n_valid) ELSE 0 END AS INTEGER) AS n_subgroups
FROM t GROUP BY model_id
"""

# Per model (and month), accuracy and the sex gaps in selection rate and recall.
_SEX_GAPS = """
  SELECT {keys}, CAST(SUM(n) AS BIGINT) AS n_rows, CAST(SUM(correct) AS DOUBLE) / SUM(n) AS accuracy,
         MAX(sel) - MIN(sel) AS dp, MAX(rec) - MIN(rec) AS eo
  FROM (
    SELECT {keys}, sex, COUNT(*) AS n, COUNT(*) FILTER (WHERE pred = y) AS correct,
           CAST(COUNT(*) FILTER (WHERE pred = 1) AS DOUBLE) / COUNT(*) AS sel,
           COALESCE(CAST(COUNT(*) FILTER (WHERE y = 1 AND pred = 1) AS DOUBLE)
                    / NULLIF(COUNT(*) FILTER (WHERE y = 1), 0), 0.0) AS rec
    FROM {source} GROUP BY {keys}, sex)
  GROUP BY {keys}
"""

MODEL_FAIRNESS_FRONTIER = "WITH " + AUDITED_CTE + """,
m AS (""" + _SEX_GAPS.format(keys="model_id", source="audited") + """)
SELECT model_id, dp, accuracy,
       COALESCE(accuracy > MAX(accuracy) OVER (ORDER BY dp ASC, accuracy DESC, model_id ASC
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE)
         AS on_frontier
FROM m
"""

_MONTHLY_CTE = AUDITED_CTE + """,
monthly_rows AS (SELECT *, CAST(date_trunc('month', decided_at) AS DATE) AS month FROM audited),
monthly AS (""" + _SEX_GAPS.format(keys="model_id, month", source="monthly_rows") + ")"

MONTHLY_PARITY = "WITH " + _MONTHLY_CTE + """
SELECT model_id, month, n_rows, accuracy, dp, eo FROM monthly
"""

MONTH_MODEL_FRONTIER = "WITH " + _MONTHLY_CTE + """,
c AS (SELECT model_id || '_' || strftime(month, '%Y-%m') AS id, dp, accuracy FROM monthly),
f AS (
  SELECT *, MAX(accuracy) OVER (ORDER BY dp ASC, accuracy DESC, id ASC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
  FROM c)
SELECT id, dp, accuracy FROM f WHERE best_before IS NULL OR accuracy > best_before
"""

BRANCH_SEX_DISPARITY = "WITH " + AUDITED_CTE + """,
g AS (
  SELECT branch_id, sex, COUNT(*) AS n, CAST(COUNT(*) AS DOUBLE) AS n_y, CAST(SUM(pred) AS DOUBLE) AS pos
  FROM audited GROUP BY branch_id, sex),
v AS (
  SELECT *, SUM(n_y) OVER (PARTITION BY branch_id) AS v_ny, SUM(pos) OVER (PARTITION BY branch_id) AS v_pos,
         COUNT(*) OVER (PARTITION BY branch_id) AS n_valid
  FROM g WHERE n >= 20),
q AS (SELECT *, pos / n_y AS p, (v_pos - pos) / (v_ny - n_y) AS q FROM v),
parity AS (
  SELECT branch_id,
         CASE WHEN MAX(n_valid) >= 2 THEN FIRST(q - p ORDER BY ROUND(ABS(q - p), 12) DESC, n DESC, sex DESC) END AS spd,
         CASE WHEN MAX(n_valid) >= 2 THEN MIN(CASE WHEN q > 0 THEN p / q END) END AS di
  FROM q GROUP BY branch_id),
sizes AS (
  SELECT branch_id, SUM(n) AS n_rows, COALESCE(SUM(n) FILTER (WHERE sex = 'Female'), 0) AS n_female,
         COALESCE(SUM(n) FILTER (WHERE sex = 'Male'), 0) AS n_male
  FROM g GROUP BY branch_id)
SELECT s.branch_id, CAST(s.n_rows AS BIGINT) AS n_rows, CAST(s.n_female AS BIGINT) AS n_female,
       CAST(s.n_male AS BIGINT) AS n_male, p.spd, p.di
FROM sizes s LEFT JOIN parity p ON s.branch_id = p.branch_id
"""

# Mitigated models against their parents on the applications both scored.
_SHARED_CTE = AUDITED_CTE + """,
pairs AS (
  SELECT model_id AS child, parent_model_id AS parent FROM {pairs_source}),
firsts AS (
  SELECT model_id, app_id, arg_min(pred, decision_id) AS pred, arg_min(sex, decision_id) AS sex,
         arg_min(age_group, decision_id) AS age_group, arg_min(y, decision_id) AS y,
         arg_min(branch_id, decision_id) AS branch_id, arg_min(decided_at, decision_id) AS decided_at
  FROM audited GROUP BY model_id, app_id),
shared AS (
  SELECT p.child AS model_id, p.parent AS parent_model_id, b.app_id, b.branch_id, b.sex, b.age_group, b.y,
         b.decided_at, b.pred AS pred_before, a.pred AS pred_after
  FROM pairs p JOIN firsts b ON b.model_id = p.parent
  JOIN firsts a ON a.model_id = p.child AND a.app_id = b.app_id),
stage_rows AS (
  SELECT model_id, parent_model_id, 'before' AS stage, sex, age_group, y, pred_before AS pred FROM shared
  UNION ALL
  SELECT model_id, parent_model_id, 'after', sex, age_group, y, pred_after FROM shared),
stage_metrics AS (""" + _SEX_GAPS.format(keys="model_id, parent_model_id, stage", source="stage_rows") + """),
long_metrics AS (
  SELECT model_id, parent_model_id, stage, 'accuracy' AS metric, accuracy AS value FROM stage_metrics
  UNION ALL SELECT model_id, parent_model_id, stage, 'dp', dp FROM stage_metrics
  UNION ALL SELECT model_id, parent_model_id, stage, 'eo', eo FROM stage_metrics),
comparison AS (
  SELECT l.model_id, l.parent_model_id, l.metric, n.n_apps,
         MAX(value) FILTER (WHERE stage = 'before') AS before,
         MAX(value) FILTER (WHERE stage = 'after') AS after
  FROM long_metrics l JOIN (SELECT model_id, COUNT(*) AS n_apps FROM shared GROUP BY model_id) n
    ON l.model_id = n.model_id
  GROUP BY l.model_id, l.parent_model_id, l.metric, n.n_apps)
"""

_REGISTRY_PAIRS = ("(SELECT model_id, parent_model_id FROM model_registry "
                   "WHERE mitigation IS NOT NULL AND parent_model_id IS NOT NULL)")
_REPORT_PAIR = "(SELECT 'm04' AS model_id, 'm03' AS parent_model_id)"

CHAMPION_CHALLENGER = "WITH " + _SHARED_CTE.format(pairs_source=_REGISTRY_PAIRS) + """
SELECT model_id, parent_model_id, metric, n_apps, before, after, after - before AS change FROM comparison
"""

MITIGATION_REPORT_SUMMARY = "WITH " + _SHARED_CTE.format(pairs_source=_REPORT_PAIR) + """
SELECT metric, before, after, after - before AS change, 'decisions' AS dataset, 'credit_risk' AS target,
       'sex' AS sensitive, 'm03' AS model_before, 'm04' AS model_after
FROM comparison
"""

MITIGATION_REPORT_SUBGROUPS = "WITH " + _SHARED_CTE.format(pairs_source=_REPORT_PAIR) + """,
sg AS (
  SELECT stage, sex, age_group, CAST(COUNT(*) FILTER (WHERE pred = y) AS DOUBLE) / COUNT(*) AS acc,
         CAST(COUNT(*) FILTER (WHERE pred = 1) AS DOUBLE) / COUNT(*) AS sel
  FROM stage_rows GROUP BY stage, sex, age_group)
SELECT b.sex, b.age_group, ROUND(b.acc, 3) AS accuracy_before, ROUND(COALESCE(a.acc, 0.0), 3) AS accuracy_after,
       ROUND(b.sel, 3) AS selection_before, ROUND(COALESCE(a.sel, 0.0), 3) AS selection_after
FROM sg b LEFT JOIN sg a ON a.stage = 'after' AND a.sex IS NOT DISTINCT FROM b.sex
  AND a.age_group IS NOT DISTINCT FROM b.age_group
WHERE b.stage = 'before'
"""

MITIGATION_REPORT_VERDICT = "WITH s AS (" + MITIGATION_REPORT_SUMMARY + """),
w AS (
  SELECT MAX(before) FILTER (WHERE metric = 'dp') - MAX(after) FILTER (WHERE metric = 'dp') AS gain,
         MAX(before) FILTER (WHERE metric = 'accuracy') - MAX(after) FILTER (WHERE metric = 'accuracy') AS drop,
         MAX(before) FILTER (WHERE metric = 'dp') AS dp_before
  FROM s)
SELECT gain, drop,
       CASE WHEN gain > 0.05 AND drop > 0.02 THEN 'success_trade_off'
            WHEN gain > 0.05 THEN 'success'
            WHEN gain <= 0 AND dp_before < 0.05 THEN 'already_fair'
            ELSE 'limited' END AS verdict
FROM w
"""

THRESHOLD_PAIR_SWEEP = "WITH " + AUDITED_CTE + """,
rows_m03 AS (SELECT sex, score, y FROM audited WHERE model_id = 'm03' AND score IS NOT NULL),
grid AS (SELECT i, 0.1::DOUBLE + 0.8::DOUBLE * i / 49 AS t FROM range(50) r(i)),
per_t AS (
  SELECT g.i, g.t, s.sex, COUNT(r.score) AS n,
         COUNT(r.score) FILTER (WHERE r.score >= g.t) AS sel,
         COUNT(r.score) FILTER (WHERE (r.score >= g.t) = (r.y = 1)) AS correct
  FROM grid g CROSS JOIN (SELECT 'Male' AS sex UNION ALL SELECT 'Female') s
  LEFT JOIN rows_m03 r ON r.sex = s.sex
  GROUP BY g.i, g.t, s.sex),
pairs AS (
  SELECT m.t AS t_male, f.t AS t_female,
         CAST(m.correct + f.correct AS DOUBLE) / (m.n + f.n) AS accuracy,
         CASE WHEN m.sel > 0 THEN (CAST(f.sel AS DOUBLE) / f.n) / (CAST(m.sel AS DOUBLE) / m.n) END AS di
  FROM per_t m JOIN per_t f ON m.sex = 'Male' AND f.sex = 'Female')
SELECT p.t_male, p.t_female, p.accuracy, p.di,
       p.di IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM pairs o
         WHERE o.di IS NOT NULL AND ABS(1 - o.di) <= ABS(1 - p.di) AND o.accuracy >= p.accuracy
           AND (ABS(1 - o.di) < ABS(1 - p.di) OR o.accuracy > p.accuracy)) AS on_frontier
FROM pairs p
"""

MONTHLY_THRESHOLD_POLICY = "WITH " + AUDITED_CTE + """,
scored AS (
  SELECT model_id, CAST(date_trunc('month', decided_at) AS DATE) AS month, sex, score, pred, y
  FROM audited WHERE score IS NOT NULL),
months AS (
  SELECT model_id, month FROM (SELECT DISTINCT model_id, month FROM scored)
  QUALIFY month > MIN(month) OVER (PARTITION BY model_id)),
grid AS (SELECT 0.1::DOUBLE + 0.8::DOUBLE * i / 49 AS t FROM range(50) r(i)),
per_t AS (
  SELECT m.model_id, m.month, s.sex, g.t, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE s.score >= g.t) AS sel,
         COUNT(*) FILTER (WHERE (s.score >= g.t) = (s.y = 1)) AS correct
  FROM months m JOIN scored s ON s.model_id = m.model_id AND s.month < m.month CROSS JOIN grid g
  GROUP BY m.model_id, m.month, s.sex, g.t),
pairs AS (
  SELECT m.model_id, m.month, m.t AS t_male, f.t AS t_female,
         CAST(m.correct + f.correct AS DOUBLE) / (m.n + f.n) AS accuracy,
         (CAST(f.sel AS DOUBLE) / f.n) / (CAST(m.sel AS DOUBLE) / m.n) AS di
  FROM per_t m JOIN per_t f ON m.model_id = f.model_id AND m.month = f.month
  WHERE m.sex = 'Male' AND f.sex = 'Female' AND m.sel > 0),
losses AS (
  SELECT *, ROUND(MAX(accuracy) OVER (PARTITION BY model_id, month) - accuracy, 12) AS loss FROM pairs),
chosen AS (
  SELECT model_id, month, t_male, t_female FROM losses WHERE loss <= 0.02
  QUALIFY ROW_NUMBER() OVER (PARTITION BY model_id, month
                             ORDER BY ROUND(ABS(1 - di), 12), loss, t_male, t_female) = 1),
applied AS (
  SELECT s.*, c.t_male, c.t_female,
         CAST(s.score >= CASE s.sex WHEN 'Male' THEN c.t_male ELSE c.t_female END AS INT) AS new_pred
  FROM scored s JOIN months m ON s.model_id = m.model_id AND s.month = m.month
  LEFT JOIN chosen c ON s.model_id = c.model_id AND s.month = c.month),
rates AS (
  SELECT model_id, month, COUNT(*) AS n, t_male, t_female,
         AVG(CAST(pred = y AS INT)) AS accuracy_before, AVG(CAST(new_pred = y AS INT)) AS accuracy_after,
         AVG(pred) FILTER (WHERE sex = 'Male') AS male_before, AVG(pred) FILTER (WHERE sex = 'Female') AS female_before,
         AVG(new_pred) FILTER (WHERE sex = 'Male') AS male_after,
         AVG(new_pred) FILTER (WHERE sex = 'Female') AS female_after
  FROM applied GROUP BY model_id, month, t_male, t_female)
SELECT model_id, month, n, t_male, t_female, accuracy_before, accuracy_after,
       CASE WHEN male_before > 0 THEN female_before / male_before END AS di_before,
       CASE WHEN male_after > 0 THEN female_after / male_after END AS di_after
FROM rates
"""
