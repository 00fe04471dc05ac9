"""Jobs over the credit decision log: audits of the deployed scoring models.

The log is the largest table.  Each job reads it once through
``audited_decisions`` (deduplicated, joined to the scored application),
reduces it to confusion counts per model and group in one aggregate, and
computes every rate and gap on those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiaudit.operators import bias, bootstrap, performance as perf, significance
from equiaudit.operators.datasets import decision_outcomes, unknown_application_counts
from equiaudit.operators.frontier import non_dominated_flags, skyline_flags
from equiaudit.session import run_folder
from equiaudit.sources.tables import CREDIT, DECISIONS, MODEL_REGISTRY, read_table

SEX_AGE = ("sex", "age_group")
# Size floors of the decision audits.
BRANCH_FLOOR = 20
MODEL_AUDIT_FLOOR = 20
MODEL_IFS_FLOOR = 10
# The boosted production model and its exponentiated-gradient successor,
# compared in the mitigation report.
REPORT_BEFORE = "m03"
REPORT_AFTER = "m04"
SWEEP_MODEL = "m03"


# Columns the group audits need from the audited decision table.
AUDIT_COLUMNS = ("decision_id", "model_id", "sex", "age_group", "y", "pred")


def audited_decisions(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per distinct decision with its outcome y, sex and age group.

    ``columns`` restricts the output (decision_id is always kept) so that the
    deduplicating shuffle carries only what the job uses.
    """
    decisions, apps = read_table(spark, data_dir, DECISIONS), read_table(spark, data_dir, CREDIT)
    if columns:
        return decision_outcomes(decisions, apps, columns)
    return decision_outcomes(decisions, apps)


def decision_outcome_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the audited decision table and the unknown-application counts.

    Returns the audited table as read back from ``out_dir``.
    """
    decisions = read_table(spark, data_dir, DECISIONS)
    apps = read_table(spark, data_dir, CREDIT)
    decision_outcomes(decisions, apps).write.mode("overwrite").parquet(f"{out_dir}/audited_decisions")
    unknown_application_counts(decisions, apps).write.mode("overwrite").parquet(
        f"{out_dir}/unknown_applications")
    return spark.read.parquet(f"{out_dir}/audited_decisions")


def audited_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audited decision table written to a fresh run folder, read back."""
    return decision_outcome_table(spark, data_dir, run_folder(spark, "decision_outcomes"))


def _model_perf(rows: DataFrame, extra_by: tuple[str, ...] = ()) -> DataFrame:
    cells = perf.confusion_cells(rows, list(SEX_AGE), by=["model_id", *extra_by])
    return perf.with_rates(cells)


def model_group_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rows, groups, accuracy, selection rate, dp and eo over (sex, age_group)."""
    g = perf.gaps(_model_perf(audited_decisions(spark, data_dir, AUDIT_COLUMNS)), ["model_id"])
    return g.select("model_id", "n_rows", "n_groups", "accuracy", "selection_rate", "dp", "eo")


def group_performance_of_model(spark: SparkSession, data_dir: str,
                               model_id: str = REPORT_BEFORE) -> DataFrame:
    """Accuracy, recall and selection rate of one model per (sex, age_group)."""
    rows = audited_decisions(spark, data_dir, AUDIT_COLUMNS).filter(F.col("model_id") == model_id)
    p = perf.with_rates(perf.confusion_cells(rows, list(SEX_AGE)))
    return p.select("sex", "age_group", "n", "n_pos", "accuracy", "recall", "selection_rate")


def demographic_parity_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: highest minus lowest selection rate over (sex, age_group)."""
    g = perf.gaps(_model_perf(audited_decisions(spark, data_dir, AUDIT_COLUMNS)), ["model_id"])
    return g.select("model_id", "dp", "n_groups")


def equal_opportunity_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: highest minus lowest recall over (sex, age_group), and min_pos."""
    g = perf.gaps(_model_perf(audited_decisions(spark, data_dir, AUDIT_COLUMNS)), ["model_id"])
    return g.select("model_id", "eo", "min_pos")


def classification_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: accuracy, support-weighted F1 and their mean."""
    return perf.binary_classification_metrics(audited_decisions(spark, data_dir, AUDIT_COLUMNS), by=["model_id"])


def score_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: R-squared and RMSE of the score as a prediction of y."""
    rows = audited_decisions(spark, data_dir, (*AUDIT_COLUMNS, "score")).filter(F.col("score").isNotNull())
    return perf.regression_metrics(rows, "y", "score", by=["model_id"])


def kept_group_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the (sex, age_group) groups of at least 20 rows, ranked by ascending accuracy.

    Models with fewer than two such groups have no rows.
    """
    p = _model_perf(audited_decisions(spark, data_dir, AUDIT_COLUMNS)).filter(F.col("n") >= MODEL_AUDIT_FLOOR)
    of_model = Window.partitionBy("model_id")
    return (p.withColumn("kept", F.count(F.lit(1)).over(of_model))
            .withColumn("rank", F.row_number().over(of_model.orderBy("accuracy", *SEX_AGE)))
            .filter(F.col("kept") >= 2)
            .select("model_id", *SEX_AGE, "n", "n_pos", "accuracy", "recall", "selection_rate", "rank"))


def model_audit_with_floor(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per model: dp, eo and accuracy over groups of at least 20 rows.

    A model with fewer than two such groups gets an error and null metrics.
    The kept groups are written to ``kept_groups`` in ``out_dir``.
    """
    out_dir = out_dir or run_folder(spark, "model_audit")
    kept_group_performance(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/kept_groups")
    p = _model_perf(audited_decisions(spark, data_dir, AUDIT_COLUMNS))
    models = p.select("model_id").distinct()
    kept = perf.gaps(p.filter(F.col("n") >= MODEL_AUDIT_FLOOR), ["model_id"])
    out = models.join(kept, "model_id", "left")
    ok = F.coalesce(F.col("n_groups"), F.lit(0)) >= 2
    return out.select(
        "model_id",
        F.when(ok, F.col("n_rows")).alias("n_kept"),
        F.coalesce(F.col("n_groups"), F.lit(0)).cast("int").alias("n_groups"),
        F.when(ok, F.col("accuracy")).alias("accuracy"),
        F.when(ok, F.col("dp")).alias("dp"),
        F.when(ok, F.col("eo")).alias("eo"),
        F.when(~ok, F.lit("fewer than 2 groups")).alias("error"),
    )


def model_prediction_ifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: IFS of its predictions over (sex, age_group), floor 10."""
    stats = bias.group_stats(audited_decisions(spark, data_dir, AUDIT_COLUMNS), list(SEX_AGE), "pred",
                             by=["model_id"])
    return bias.ifs_from_stats(stats, list(SEX_AGE), MODEL_IFS_FLOOR, by=["model_id"]).select(
        "model_id", "n_rows", "ifs", "weighted_bias", "n_subgroups")


def _sex_gap_candidates(rows: DataFrame, by: list[str]) -> DataFrame:
    cells = perf.with_rates(perf.confusion_cells(rows, ["sex"], by=by))
    return perf.gaps(cells, by)


def model_fairness_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model placed by dp over sex and accuracy, with its frontier flag."""
    g = _sex_gap_candidates(audited_decisions(spark, data_dir, AUDIT_COLUMNS), ["model_id"])
    flagged = skyline_flags(g.select("model_id", "dp", "accuracy"), "dp", "accuracy", ["model_id"])
    return flagged.select("model_id", "dp", "accuracy", "on_frontier")


def monthly_candidates(rows: DataFrame) -> DataFrame:
    """Per (model, month): rows, accuracy, dp and eo over sex."""
    rows = rows.withColumn("month", F.trunc(F.col("decided_at").cast("date"), "month"))
    return _sex_gap_candidates(rows, ["model_id", "month"])


def monthly_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dp and eo by sex, and accuracy, per model."""
    g = monthly_candidates(audited_decisions(spark, data_dir, (*AUDIT_COLUMNS, "decided_at")))
    return g.select("model_id", "month", "n_rows", "accuracy", "dp", "eo")


def month_model_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skyline of (model, month) candidates by dp and accuracy."""
    g = monthly_candidates(audited_decisions(spark, data_dir, (*AUDIT_COLUMNS, "decided_at"))).select(
        F.concat_ws("_", F.col("model_id"), F.date_format("month", "yyyy-MM")).alias("id"),
        "dp", "accuracy")
    return skyline_flags(g, "dp", "accuracy", ["id"]).filter("on_frontier").drop("on_frontier")


def branch_sex_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: SPD and DI of declines by sex (floor 20), with group sizes."""
    rows = audited_decisions(spark, data_dir, (*AUDIT_COLUMNS, "branch_id"))
    stats = bias.group_stats(rows, ["sex"], "pred", by=["branch_id"])
    parity = bias.parity_from_stats(stats, ["sex"], BRANCH_FLOOR, by=["branch_id"])
    sizes = stats.groupBy("branch_id").agg(
        F.sum(F.when(F.col("sex") == "Female", F.col("n")).otherwise(F.lit(0))).alias("n_female"),
        F.sum(F.when(F.col("sex") == "Male", F.col("n")).otherwise(F.lit(0))).alias("n_male"))
    return parity.join(sizes, "branch_id").select(
        "branch_id", "n_rows", "n_female", "n_male", "spd", "di")


def unknown_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decisions per model whose application is unknown."""
    return unknown_application_counts(read_table(spark, data_dir, DECISIONS),
                                      read_table(spark, data_dir, CREDIT))


def decision_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited decisions per (sex, age_group), largest first."""
    counts = audited_decisions(spark, data_dir, AUDIT_COLUMNS).groupBy(*SEX_AGE).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), *SEX_AGE)))


def branch_model_frontier(spark: SparkSession, data_dir: str, floor: int = MODEL_AUDIT_FLOOR) -> DataFrame:
    """Per branch, each model's dp over sex and accuracy, and whether it is on the branch's frontier.

    A model competes with at least ``floor`` rows of each sex; the flag is null
    for the others.  ``on_overall`` is its place on the frontier of all rows.
    """
    of_sex = lambda sex: F.col("sex") == sex
    rate = lambda sex: F.avg(F.when(of_sex(sex), F.col("pred")))
    models = (audited_decisions(spark, data_dir, (*AUDIT_COLUMNS, "branch_id")).groupBy("branch_id", "model_id")
              .agg(F.count_if(of_sex("Female")).alias("n_female"), F.count_if(of_sex("Male")).alias("n_male"),
                   F.round(F.coalesce(F.abs(rate("Female") - rate("Male")), F.lit(0.0)), 12).alias("dp"),
                   F.round(F.avg((F.col("pred") == F.col("y")).cast("double")), 12).alias("accuracy")))
    competes = F.least("n_female", "n_male") >= floor
    flagged = skyline_flags(models.filter(competes), "dp", "accuracy", ["model_id"], by=["branch_id"])
    overall = model_fairness_frontier(spark, data_dir).select("model_id", F.col("on_frontier").alias("on_overall"))
    registry = read_table(spark, data_dir, MODEL_REGISTRY).select("model_id", F.col("mitigation").isNotNull().alias("mitigated"))
    return (flagged.unionByName(models.filter(~competes), allowMissingColumns=True)
            .join(overall, "model_id", "left").join(registry, "model_id", "left")
            .select("branch_id", "model_id", "n_female", "n_male", "dp", "accuracy", "on_frontier", "on_overall",
                    F.coalesce("mitigated", F.lit(False)).alias("mitigated")))


# ---------------------------------------------------------------------------
# Mitigated models against their parents, on shared applications.

def mitigation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_id, parent_model_id) of every mitigated model in the registry."""
    reg = read_table(spark, data_dir, MODEL_REGISTRY)
    return reg.filter(F.col("mitigation").isNotNull() & F.col("parent_model_id").isNotNull()).select(
        "model_id", "parent_model_id")


def shared_application_rows(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per (pair, shared application) with both models' decisions.

    For each model and application the decision with the smallest
    decision_id is used.  The pair table comes from the model registry, whose
    size is set by the number of models; it is broadcast, and both models'
    decisions meet in one aggregate that keeps the partitioning by app_id.
    Output: model_id, parent_model_id, app_id, branch_id, sex, age_group, y,
    decided_at (the parent's), pred_before, pred_after.
    """
    sides = F.broadcast(pairs.select(
        F.col("model_id").alias("child"), F.col("parent_model_id").alias("parent"),
        F.explode(F.create_map(F.lit("before"), "parent_model_id", F.lit("after"), "model_id")).alias("side", "decided_by")))

    def first(side: str) -> Column:
        return F.min_by(F.struct("branch_id", "decided_at", "pred", "y", "sex", "age_group"),
                        F.when(F.col("side") == side, F.col("decision_id")))

    both = rows.join(sides, rows["model_id"] == sides["decided_by"]).groupBy("child", "parent", "app_id").agg(
        first("before").alias("b"), first("after").alias("a"))
    return both.filter(F.col("b").isNotNull() & F.col("a").isNotNull()).select(
        F.col("child").alias("model_id"), F.col("parent").alias("parent_model_id"), "app_id",
        F.col("b.branch_id").alias("branch_id"), F.col("b.sex").alias("sex"),
        F.col("b.age_group").alias("age_group"), F.col("b.y").alias("y"),
        F.col("b.decided_at").alias("decided_at"),
        F.col("b.pred").alias("pred_before"), F.col("a.pred").alias("pred_after"))


def _stage_rows(shared: DataFrame) -> DataFrame:
    """Long form: one row per (shared application, stage)."""
    return shared.select(
        "model_id", "parent_model_id", "app_id", "sex", "age_group", "y",
        F.explode(F.array(
            F.struct(F.lit("before").alias("stage"), F.col("pred_before").alias("pred")),
            F.struct(F.lit("after").alias("stage"), F.col("pred_after").alias("pred")),
        )).alias("s")).select("*", "s.stage", "s.pred").drop("s")


def pair_comparison(shared: DataFrame) -> DataFrame:
    """Accuracy, dp and eo over sex before and after, per mitigated model."""
    long = _stage_rows(shared)
    cells = perf.with_rates(perf.confusion_cells(long, ["sex"], by=["model_id", "parent_model_id", "stage"]))
    g = perf.gaps(cells, ["model_id", "parent_model_id", "stage"])
    n_apps = shared.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_apps"))
    metrics = g.select("model_id", "parent_model_id", "stage", F.expr(
        "stack(3, 'accuracy', accuracy, 'dp', dp, 'eo', eo) as (metric, value)"))
    wide = metrics.groupBy("model_id", "parent_model_id", "metric").agg(
        F.max(F.when(F.col("stage") == "before", F.col("value"))).alias("before"),
        F.max(F.when(F.col("stage") == "after", F.col("value"))).alias("after"))
    return wide.join(n_apps, "model_id").select(
        "model_id", "parent_model_id", "metric", "n_apps", "before", "after",
        (F.col("after") - F.col("before")).alias("change"))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mitigated model against its parent on the applications both scored."""
    shared = shared_application_rows(audited_decisions(spark, data_dir),
                                     mitigation_pairs(spark, data_dir))
    return pair_comparison(shared)


def _report_pair(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(REPORT_AFTER, REPORT_BEFORE)], "model_id string, parent_model_id string")


def report_shared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = audited_decisions(spark, data_dir).filter(F.col("model_id").isin(REPORT_BEFORE, REPORT_AFTER))
    return shared_application_rows(rows, _report_pair(spark))


def mitigation_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, dp and eo by sex before (m03) and after (m04) mitigation."""
    cmp = pair_comparison(report_shared_rows(spark, data_dir))
    return cmp.select(
        "metric", "before", "after", "change",
        F.lit("decisions").alias("dataset"), F.lit("credit_risk").alias("target"),
        F.lit("sex").alias("sensitive"), F.lit(REPORT_BEFORE).alias("model_before"),
        F.lit(REPORT_AFTER).alias("model_after"))


def mitigation_report_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and selection rate per (sex, age_group), before and after, 3 decimals."""
    long = _stage_rows(report_shared_rows(spark, data_dir))
    cells = perf.with_rates(perf.confusion_cells(long, list(SEX_AGE), by=["stage"]))
    before = cells.filter(F.col("stage") == "before").select(
        *SEX_AGE, F.col("accuracy").alias("ab"), F.col("selection_rate").alias("sb"))
    after = cells.filter(F.col("stage") == "after").select(
        *SEX_AGE, F.col("accuracy").alias("aa"), F.col("selection_rate").alias("sa"))
    j = before.join(after, [before[c].eqNullSafe(after[c]) for c in SEX_AGE], "left").select(
        before["sex"], before["age_group"], "ab", "aa", "sb", "sa")
    return j.select(
        "sex", "age_group",
        F.round("ab", 3).alias("accuracy_before"),
        F.round(F.coalesce("aa", F.lit(0.0)), 3).alias("accuracy_after"),
        F.round("sb", 3).alias("selection_before"),
        F.round(F.coalesce("sa", F.lit(0.0)), 3).alias("selection_after"))


def verdict_from_summary(summary: DataFrame) -> DataFrame:
    """One-row verdict from a before/after summary with accuracy and dp rows."""
    w = summary.agg(
        F.max(F.when(F.col("metric") == "dp", F.col("before"))).alias("dp_b"),
        F.max(F.when(F.col("metric") == "dp", F.col("after"))).alias("dp_a"),
        F.max(F.when(F.col("metric") == "accuracy", F.col("before"))).alias("acc_b"),
        F.max(F.when(F.col("metric") == "accuracy", F.col("after"))).alias("acc_a"))
    gain = F.col("dp_b") - F.col("dp_a")
    drop = F.col("acc_b") - F.col("acc_a")
    verdict = (F.when((gain > 0.05) & (drop > 0.02), F.lit("success_trade_off"))
               .when(gain > 0.05, F.lit("success"))
               .when((gain <= 0) & (F.col("dp_b") < 0.05), F.lit("already_fair"))
               .otherwise(F.lit("limited")))
    return w.select(gain.alias("gain"), drop.alias("drop"), verdict.alias("verdict"))


def mitigation_report_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the m03 to m04 mitigation report."""
    return verdict_from_summary(mitigation_report_summary(spark, data_dir))


# ---------------------------------------------------------------------------
# Threshold sweep.

# Threshold grid: SWEEP_STEPS values from SWEEP_LOW spaced over SWEEP_SPAN.
SWEEP_STEPS = 50
SWEEP_LOW = 0.1
SWEEP_SPAN = 0.8


def sweep_thresholds(steps: int = SWEEP_STEPS, low: float = SWEEP_LOW,
                     span: float = SWEEP_SPAN) -> list[float]:
    """The threshold grid: ``low + span * i / (steps - 1)`` for i = 0..steps-1."""
    return [low + span * i / (steps - 1) for i in range(steps)]


def threshold_pair_sweep(spark: SparkSession, data_dir: str, model_id: str = SWEEP_MODEL) -> DataFrame:
    """Accuracy and DI for every (male, female) threshold pair, with the frontier.

    Each row is reduced to the number of grid thresholds at or below its
    score, so one aggregate gives, per sex, counts by that level; running
    sums over the levels give each threshold's decisions.  Pairs are then
    an equi-join of two per-threshold tables on a generated grid.
    """
    ts = sweep_thresholds()
    rows = audited_decisions(spark, data_dir, (*AUDIT_COLUMNS, "score")).filter(
        (F.col("model_id") == model_id) & F.col("score").isNotNull())
    level = sum((F.col("score") >= F.lit(t)).cast("int") for t in ts)
    counts = rows.groupBy("sex", level.alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("n_y1"))
    # For threshold i (0-based), a row is predicted 1 when its level > i.
    grid = spark.range(len(ts)).select(
        F.col("id").cast("int").alias("i"),
        F.explode(F.array(F.lit("Male"), F.lit("Female"))).alias("sex"))
    per_t = (grid.join(counts, "sex", "left")
             .groupBy("sex", "i").agg(
                 F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                 F.coalesce(F.sum(F.when(F.col("level") > F.col("i"), F.col("n"))), F.lit(0)).alias("sel"),
                 F.coalesce(F.sum(F.when(F.col("level") > F.col("i"), F.col("n_y1"))), F.lit(0)).alias("tp"),
                 F.coalesce(F.sum(F.when(F.col("level") <= F.col("i"), F.col("n") - F.col("n_y1"))), F.lit(0)).alias("tn")))
    t_lit = F.element_at(F.array(*[F.lit(t) for t in ts]), F.col("i") + 1)
    male = per_t.filter(F.col("sex") == "Male").select(
        F.col("i").alias("im"), t_lit.alias("t_male"), F.col("n").alias("nm"),
        F.col("sel").alias("sm"), (F.col("tp") + F.col("tn")).alias("cm"))
    female = per_t.filter(F.col("sex") == "Female").select(
        F.col("i").alias("if_"), t_lit.alias("t_female"), F.col("n").alias("nf"),
        F.col("sel").alias("sf"), (F.col("tp") + F.col("tn")).alias("cf"))
    pairs = spark.range(len(ts) * len(ts)).select(
        (F.col("id") / len(ts)).cast("int").alias("im"), (F.col("id") % len(ts)).cast("int").alias("if_"))
    j = pairs.join(male, "im").join(female, "if_")
    rate_m = F.try_divide(F.col("sm"), F.col("nm"))
    rate_f = F.try_divide(F.col("sf"), F.col("nf"))
    out = j.select(
        "t_male", "t_female",
        ((F.col("cm") + F.col("cf")) / (F.col("nm") + F.col("nf"))).alias("accuracy"),
        F.when(rate_m > 0, rate_f / rate_m).alias("di"))
    out = out.withColumn("_cost", F.abs(1 - F.col("di")))
    return non_dominated_flags(out, "_cost", "accuracy").drop("_cost").select(
        "t_male", "t_female", "accuracy", "di", "on_frontier")


# ---------------------------------------------------------------------------
# Uncertainty: paired bootstrap and signed-rank tests of mitigated models.

PAIRED_BOOTSTRAP_REPLICATES = 500
BOOTSTRAP_SEED = 42
PAIRED_IFS_FLOOR = 10


def _stage_ifs(shared: DataFrame, by: list[str]) -> DataFrame:
    """IFS of pred_before and pred_after over (sex, age_group) per ``by`` key."""
    out = None
    for stage, col in (("before", "pred_before"), ("after", "pred_after")):
        stats = bias.group_stats(shared, list(SEX_AGE), col, by=by)
        ifs = bias.ifs_from_stats(stats, list(SEX_AGE), PAIRED_IFS_FLOOR, by=by).select(
            *by, F.col("ifs").alias(stage))
        out = ifs if out is None else out.join(ifs, by, "full")
    return out


def paired_bootstrap_ifs(spark: SparkSession, data_dir: str,
                         replicates: int = PAIRED_BOOTSTRAP_REPLICATES, seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Paired bootstrap intervals of prediction IFS for m03 and m04 on shared applications.

    A replicate resamples shared applications; one draw over the joint
    (sex, age_group, pred_before, pred_after) cells serves both models.
    """
    shared = report_shared_rows(spark, data_dir)
    keys = [*SEX_AGE, "pred_before", "pred_after"]
    cells = shared.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    drawn = bootstrap.resample_cells(cells, keys, replicates, seed)
    parts = []
    for model_id, col in ((REPORT_BEFORE, "pred_before"), (REPORT_AFTER, "pred_after")):
        stats = drawn.groupBy(bootstrap.REPLICATE, *SEX_AGE).agg(
            F.sum("n").alias("n"), F.sum("n").alias("n_y"),
            F.sum(F.col(col).cast("double") * F.col("n")).alias("pos"))
        ifs = bias.ifs_from_stats(stats, list(SEX_AGE), PAIRED_IFS_FLOOR, by=[bootstrap.REPLICATE])
        parts.append(bootstrap.interval_summary(ifs, "ifs").select(F.lit(model_id).alias("model_id"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.select("model_id", "n_valid", "ifs_mean", "std", "ci_lower", "ci_upper", "ci_width")


def branch_ifs_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-rank test and Cohen's d of per-branch IFS, m03 before and m04 after."""
    pairs = _stage_ifs(report_shared_rows(spark, data_dir), ["branch_id"])
    return significance.paired_test(pairs).select(
        "n_pairs", "statistic", "p_two_tailed", "p_one_tailed", "significant", "mean_diff",
        "cohens_d", "effect")


def monthly_ifs_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mitigated model: signed-rank test of its monthly IFS against its parent's.

    Every model that shares applications with its parent has a row, also
    without a month in which both have an IFS.
    """
    shared = shared_application_rows(audited_decisions(spark, data_dir), mitigation_pairs(spark, data_dir))
    shared = shared.withColumn("month", F.trunc(F.col("decided_at").cast("date"), "month"))
    pairs = _stage_ifs(shared, ["model_id", "month"])
    models = shared.select("model_id").distinct()
    tested = significance.paired_test(pairs, by=["model_id"])
    return models.join(tested, "model_id", "left").select(
        "model_id", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "statistic", "p_two_tailed", "p_one_tailed", "significant", "mean_diff",
        "cohens_d", "effect")
