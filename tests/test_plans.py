"""Physical plans of the metric jobs: JVM-only, pruned scans, partition-free results."""

from __future__ import annotations

import re

import pytest

from equiaudit.compare import diff_rows
from equiaudit.operators import bias, datasets
from equiaudit.plans import census, configs, decisions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decision_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(decisions.model_group_audit(spark, small_dir))
    assert "notes" not in plan and "logged_at" not in plan


LOG_JOBS = [
    decisions.audited_decisions, decisions.champion_challenger,
    decisions.monthly_ifs_significance,
    decisions.monthly_parity,
    decisions.score_regression_metrics,
    decisions.branch_sex_disparity,
    decisions.classification_metrics_by_model,
    decisions.decision_group_counts,
    decisions.model_group_audit,
    decisions.demographic_parity_by_model,
    decisions.equal_opportunity_by_model,
    decisions.kept_group_performance,
]


@pytest.mark.parametrize("job", LOG_JOBS, ids=[j.__name__ for j in LOG_JOBS])
def test_log_partitions_grow_with_the_log(spark, small_dir, monkeypatch, job):
    """No shuffle of single decisions leaves their number of partitions to the session's settings."""
    monkeypatch.setattr(datasets, "DECISIONS_PER_PARTITION", 20)
    parts = -(-spark.read.parquet(f"{small_dir}/decisions.parquet").count() // 20)
    by_application = re.findall(r"Exchange hashpartitioning\(.*?app_id#\d+L?, (\d+)\)", _plan(job(spark, small_dir)))
    assert by_application and set(by_application) == {str(parts)}


def test_results_do_not_depend_on_partitioning(spark, mid_dir):
    rows = census.prepared_income(spark, mid_dir)
    a = bias.bias_summary(rows, ["sex", "race"], "income", 20, ifs_min_n=10).drop("spd_group").collect()
    b = bias.bias_summary(rows.repartition(13, "record_id"), ["sex", "race"], "income", 20,
                          ifs_min_n=10).drop("spd_group").collect()
    assert not diff_rows([tuple(r) for r in a], [tuple(r) for r in b], rel=1e-12)


def test_config_audit_writes_side_tables(spark, small_dir, tmp_path):
    out = str(tmp_path / "cfg")
    summary = configs.config_audit(spark, small_dir, out)
    assert summary.count() == spark.read.parquet(f"{out}/summary").count()
    assert spark.read.parquet(f"{out}/group_counts").count() > 0
