"""Jobs over the census survey: the income benchmark table and its audits.

Each function takes a session and the folder that holds the tables, and
returns a lazy DataFrame.  Audits share one cell aggregate per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiaudit.functions.columns import group_label
from equiaudit.operators import bias, bootstrap, drift
from equiaudit.operators.datasets import prepare_income
from equiaudit.operators.groups import filter_min_group
from equiaudit.operators.subgroups import compounded_gaps
from equiaudit.session import run_folder
from equiaudit.sources.tables import CENSUS, read_table

SEX_RACE = ("sex", "race")
# Size floors used by the census audits.
PARITY_FLOOR = 10
IFS_FLOOR = 10
FILTER_FLOOR = 20


def prepared_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """The income benchmark table prepared from raw census records."""
    return prepare_income(read_table(spark, data_dir, CENSUS))


def income_rates_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of over-50K incomes per race, without a size floor."""
    return bias.outcome_rates(prepared_income(spark, data_dir), ["race"], "income").select(
        "race", "n", "rate")


def income_parity_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistical parity difference of income over race (floor 10)."""
    stats = bias.group_stats(prepared_income(spark, data_dir), ["race"], "income")
    p = bias.parity_from_stats(stats, ["race"], PARITY_FLOOR)
    return p.select("spd", F.col("spd_group.race").alias("group_label"),
                    F.col("n_valid").cast("int").alias("n_valid"))


def income_impact_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disparate impact of income over race (floor 10)."""
    stats = bias.group_stats(prepared_income(spark, data_dir), ["race"], "income")
    p = bias.parity_from_stats(stats, ["race"], PARITY_FLOOR)
    return p.select("di", F.col("n_valid").cast("int").alias("n_valid"))


def income_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """MI in nats between income and sex, race, and the (sex, race) pair.

    One aggregate to (sex, race, income) cells; the three features are
    marginals of that small table.
    """
    cells = bias.outcome_cells(prepared_income(spark, data_dir), list(SEX_RACE), "income")
    parts = []
    for name, groups in (("sex", ["sex"]), ("race", ["race"]), ("sex_race", ["sex", "race"])):
        marg = cells.groupBy(*groups, "income").agg(F.sum("n").alias("n"))
        parts.append(bias.mutual_information_from_cells(marg, groups, "income")
                     .select(F.lit(name).alias("feature"), "mi"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def income_ifs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersectional Fairness Score of income over (sex, race), floor 10."""
    stats = bias.group_stats(prepared_income(spark, data_dir), list(SEX_RACE), "income")
    return bias.ifs_from_stats(stats, list(SEX_RACE), IFS_FLOOR).select(
        "ifs", "weighted_bias", "n_subgroups", "n_excluded")


def income_ifs_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-(sex, race) IFS terms, including groups excluded by the floor."""
    stats = bias.group_stats(prepared_income(spark, data_dir), list(SEX_RACE), "income")
    return bias.ifs_breakdown_from_stats(stats, list(SEX_RACE), IFS_FLOOR).select(
        "sex", "race", "n", "positive_rate", "spd", "population_weight",
        "weighted_contribution", "excluded")


def income_impact_vs_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each race's over-50K rate relative to the best race (four-fifths rule)."""
    return bias.impact_vs_best(prepared_income(spark, data_dir), ["race"], "income").select(
        "race", "n", "rate", "ratio", "flagged")


def income_group_counts_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per race in the income table, largest first, with a rank."""
    counts = (prepared_income(spark, data_dir).filter(F.col("race").isNotNull())
              .groupBy("race").agg(F.count(F.lit(1)).alias("n")))
    # Ranking runs over the aggregated groups only.
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("race")))
    return counts.withColumn("rank", rank.cast("int")).orderBy("rank")


def income_rows_in_large_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income rows whose (sex, race) group has at least 20 rows."""
    rows = prepared_income(spark, data_dir).select("record_id", "sex", "race", "income")
    return filter_min_group(rows, list(SEX_RACE), FILTER_FLOOR)


def income_reweighing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweighing weights per (sex, race, income) cell."""
    return bias.reweigh(prepared_income(spark, data_dir), list(SEX_RACE), "income").select(
        "sex", "race", "income", "n", "weight")


def income_compounded_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-50K rates of all combinations of sex, race and native country, with those below every broader group."""
    return compounded_gaps(prepared_income(spark, data_dir), ("sex", "race", "native_country"), "income", FILTER_FLOOR)


def census_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw census row with its intersectional sex and race label."""
    census = read_table(spark, data_dir, CENSUS)
    return census.select(
        "record_id", F.col("sex").alias("sex_value"), F.col("race").alias("race_value"),
        group_label(["sex", "race"]).alias("group_label"))


# ---------------------------------------------------------------------------
# Drift between the 2023 and 2024 survey waves.

WAVE_A = 2023
WAVE_B = 2024
DRIFT_FLOOR = 20


def income_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared income rows tagged side 'A' (2023 wave) or 'B' (2024 wave)."""
    side = (F.when(F.col("survey_year") == WAVE_A, F.lit("A"))
            .when(F.col("survey_year") == WAVE_B, F.lit("B")))
    return prepared_income(spark, data_dir).withColumn(drift.SIDE, side).filter(
        F.col(drift.SIDE).isNotNull())


def _wave_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.side_metrics(income_by_wave(spark, data_dir), list(SEX_RACE), "income", DRIFT_FLOOR)


def wave_representation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each (sex, race) group in each wave and its shift in points."""
    return drift.representation_shift(income_by_wave(spark, data_dir), list(SEX_RACE))


def wave_outcome_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-50K rate per race in each wave, aligned by race."""
    return drift.outcome_rate_shift(income_by_wave(spark, data_dir), ["race"], "income")


def wave_fairness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded fairness profile (parity, impact, independence, DI gap) per wave."""
    sides = spark.range(1).select(F.explode(F.array(F.lit("A"), F.lit("B"))).alias(drift.SIDE))
    metrics = sides.join(_wave_metrics(spark, data_dir), drift.SIDE, "left")
    return drift.fairness_profile(metrics)


def wave_metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """SPD, DI and MI by (sex, race) in each wave, with delta and status."""
    return drift.metric_drift(_wave_metrics(spark, data_dir))


def wave_drift_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Wave drift report: writes the shift and findings tables, returns the metric drift."""
    waves = income_by_wave(spark, data_dir)
    metrics = drift.side_metrics(waves, list(SEX_RACE), "income", DRIFT_FLOOR)
    metric_rows = drift.metric_drift(metrics)
    drift.representation_shift(waves, list(SEX_RACE)).write.mode("overwrite").parquet(
        f"{out_dir}/representation_shift")
    drift.outcome_rate_shift(waves, ["race"], "income").write.mode("overwrite").parquet(
        f"{out_dir}/outcome_rate_shift")
    drift.drift_findings(metric_rows).write.mode("overwrite").parquet(f"{out_dir}/drift_findings")
    return metric_rows


def census_wave_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wave drift report with its side tables in a fresh run folder."""
    return wave_drift_job(spark, data_dir, run_folder(spark, "wave_drift"))


# ---------------------------------------------------------------------------
# Bootstrap interval of the income IFS.

BOOTSTRAP_REPLICATES = 1000
BOOTSTRAP_SEED = 42


def income_ifs_bootstrap(spark: SparkSession, data_dir: str, replicates: int = BOOTSTRAP_REPLICATES,
                         seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Bootstrap 95% interval, mean and deviation of the income IFS over (sex, race).

    Each replicate resamples all prepared rows with replacement through a
    multinomial draw over the (sex, race, income) cells and reapplies the
    floor; undefined replicates are dropped.
    """
    cells = bias.outcome_cells(prepared_income(spark, data_dir), list(SEX_RACE), "income")
    drawn = bootstrap.resample_cells(cells, [*SEX_RACE, "income"], replicates, seed)
    stats = bias.stats_from_cells(drawn, list(SEX_RACE), "income", by=[bootstrap.REPLICATE])
    ifs = bias.ifs_from_stats(stats, list(SEX_RACE), IFS_FLOOR, by=[bootstrap.REPLICATE])
    return bootstrap.interval_summary(ifs, "ifs").select(
        "ifs_mean", "ci_lower", "ci_upper", "ci_width", "std", "n_valid")
