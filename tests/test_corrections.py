"""Long CSV lines, equal pairs, and side tables of the decision audits."""

from __future__ import annotations

import time

from pyspark.sql import functions as F
from equiaudit.plans import decisions
from equiaudit.sources import raw_text


def test_csv_fields(spark):
    # Made-up upload lines.
    lines = ['a,"b, c", d ,N/A,', '"x ""y"" z",#N/A N/A', "," * 40_000, ",".join(['"q, r"'] * 10_000)]
    frame = spark.createDataFrame([(t,) for t in lines], "text string")
    started = time.time()
    trimmed = [r[0] for r in frame.select(raw_text.csv_fields(F.col("text"))).collect()]
    assert time.time() - started < 20
    assert trimmed[0] == ["a", "b, c", "d", None, None]
    assert trimmed[1][1] == "#N/A N/A"
    assert [len(t) for t in trimmed[2:]] == [40_001, 10_000] and set(trimmed[3]) == {"q, r"}
    kept = frame.select(raw_text.csv_fields(F.col("text"), raw_text.CSV_NULL_TOKENS, trim=False)).collect()
    assert kept[0][0] == ["a", "b, c", " d ", None, None] and kept[1][0][1] is None


def test_every_model_with_shared_applications_is_tested(spark, small_dir):
    pairs = decisions.mitigation_pairs(spark, small_dir)
    shared = decisions.shared_application_rows(decisions.audited_decisions(spark, small_dir), pairs)
    expected = {r.model_id for r in shared.select("model_id").distinct().collect()}
    rows = decisions.monthly_ifs_significance(spark, small_dir).collect()
    assert {r.model_id for r in rows} == expected and len(rows) == len(expected)
    assert all((r.statistic is None) == (r.n_pairs < 3) for r in rows)


def test_kept_groups_add_up_to_the_model_audit(spark, mid_dir, tmp_path):
    audit = decisions.model_audit_with_floor(spark, mid_dir, str(tmp_path)).collect()
    kept = spark.read.parquet(f"{tmp_path}/kept_groups")
    totals = {r.model_id: r.n for r in kept.groupBy("model_id").agg(F.sum("n").alias("n")).collect()}
    assert totals == {r.model_id: r.n_kept for r in audit if r.error is None}
    for r in kept.groupBy("model_id").agg(F.sort_array(F.collect_list(F.struct("rank", "accuracy"))).alias("g")).collect():
        assert [x.accuracy for x in r.g] == sorted(x.accuracy for x in r.g)


def test_branch_frontier(spark, mid_dir):
    rows = decisions.branch_model_frontier(spark, mid_dir).collect()
    assert len({(r.branch_id, r.model_id) for r in rows}) == len(rows)
    branches = {}
    for r in rows:
        assert (r.on_frontier is None) == (min(r.n_female, r.n_male) < 20)
        if r.on_frontier is not None:
            branches.setdefault(r.branch_id, []).append(r)
    assert branches
    for models in branches.values():
        best = -1.0
        for r in sorted(models, key=lambda r: (r.dp, -r.accuracy, r.model_id)):
            assert r.on_frontier == (r.accuracy > best)
            best = max(best, r.accuracy)


def test_group_counts_cover_the_audited_decisions(spark, mid_dir):
    rows = decisions.decision_group_counts(spark, mid_dir).orderBy("rank").collect()
    assert sum(r.n for r in rows) == decisions.audited_decisions(spark, mid_dir).count()
    assert [r.n for r in rows] == sorted((r.n for r in rows), reverse=True)
