"""Jobs that profile stored tables and prepare columns for modelling."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiaudit.ml.features import TablePrep
from equiaudit.operators import prepare, profile
from equiaudit.session import run_folder
from equiaudit.sources.tables import CENSUS, CREDIT, DECISIONS, RECORD_TABLES, SCREENINGS, read_table

SCREENING_NUMERIC = ("age", "priors_count", "days_b_screening_arrest", "decile_score", "is_recid")
SCREENING_TEXT = ("c_charge_degree", "race", "sex", "score_text")
SCREENING_SCALED = ("age", "priors_count", "days_b_screening_arrest", "decile_score")
SCREENING_FEATURES = ("age", "c_charge_degree", "race", "sex", "priors_count",
                      "days_b_screening_arrest", "decile_score", "score_text")
# Rows before this instant fit the statistics of the time-split jobs.
FIT_BEFORE = "2024-07-01 00:00:00"
CREDIT_CODE_COLUMNS = (
    "branch_id", "checking_account", "credit_history", "purpose", "savings", "employment",
    "personal_status", "other_debtors", "property", "other_plans", "housing", "job",
    "telephone", "foreign_worker",
)
BINARIZED = ("sex", "c_charge_degree", "is_recid")
POSITIVE_SCORE_TEXT = "High"
PREVIEW_ROWS = 5
# Relative rank accuracy of the approximate median (1 / accuracy).
APPROX_MEDIAN_ACCURACY = 10000


def _screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCREENINGS)


def imputed_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screenings with numeric nulls set to the median and text nulls to the mode."""
    rows = _screenings(spark, data_dir).select("screening_id", *SCREENING_NUMERIC, *SCREENING_TEXT)
    fills = prepare.imputation_values(rows, SCREENING_NUMERIC, SCREENING_TEXT)
    out = prepare.impute(rows, fills, SCREENING_NUMERIC, SCREENING_TEXT)
    return out.select("screening_id", "age", "c_charge_degree", "race", "sex", "priors_count",
                      "days_b_screening_arrest", "decile_score", "is_recid", "score_text")


def label_encoded_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns of the imputed screenings replaced by their sorted-value rank."""
    rows = imputed_screenings(spark, data_dir).select("screening_id", *SCREENING_TEXT)
    for c in SCREENING_TEXT:
        rows = prepare.apply_codes(rows, c, prepare.sorted_codes(rows, c))
    return rows.select("screening_id", *SCREENING_TEXT)


def standardized_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric screening features z-scored with statistics of earlier rows."""
    rows = _screenings(spark, data_dir)
    stats = prepare.mean_and_deviation(rows.filter(F.col("screened_at") < F.lit(FIT_BEFORE).cast("timestamp_ntz")),
                                       SCREENING_SCALED)
    return rows.select("screening_id", *[prepare.zscore(F.col(c), *stats[c]).alias(c) for c in SCREENING_SCALED])


def preprocessed_screenings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Screenings cleaned for modelling: impute, label-encode, z-score; target kept.

    Writes the cleaned table and the fitted statistics (JSON) to ``out_dir``.
    """
    out_dir = out_dir or run_folder(spark, "preprocess")
    rows = _screenings(spark, data_dir)
    numeric = [c for c in SCREENING_FEATURES if c not in SCREENING_TEXT]
    text = [c for c in SCREENING_FEATURES if c in SCREENING_TEXT]
    model = TablePrep(numericCols=numeric, textCols=text).fit(rows)
    target_fill = prepare.imputation_values(rows, ["is_recid"], [])["is_recid"]
    cleaned = model.transform(rows).select(
        "screening_id", *SCREENING_FEATURES,
        F.coalesce(F.col("is_recid").cast("double"), F.lit(target_fill)).cast("int").alias("is_recid"))
    cleaned.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    model.write().overwrite().save(f"{out_dir}/statistics")
    stats = model.statistics()
    stats["target_fill"] = target_fill
    spark.createDataFrame([(json.dumps(stats),)], "statistics string").write.mode("overwrite").json(
        f"{out_dir}/statistics_json")
    return spark.read.parquet(f"{out_dir}/cleaned")


def binarized_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """sex, c_charge_degree and is_recid reduced to 0/1 by the binarizing rule."""
    rows = _screenings(spark, data_dir)
    rules = prepare.binarize_rules(rows, BINARIZED)
    return rows.select("screening_id", *[prepare.binarize(c, rules[c]).alias(c) for c in BINARIZED])


def encoded_score_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_text as a 'High' flag and as its sorted-class code."""
    rows = _screenings(spark, data_dir).select("screening_id", "score_text")
    coded = prepare.apply_codes(rows.withColumn("score_code", F.col("score_text")), "score_code",
                                prepare.sorted_codes(rows, "score_text"))
    return coded.select(
        "screening_id",
        F.coalesce((F.col("score_text") == POSITIVE_SCORE_TEXT).cast("int"), F.lit(0)).alias("is_high"),
        "score_code")


def credit_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes in first-seen order on earlier applications, -1 when unseen."""
    apps = read_table(spark, data_dir, CREDIT)
    train = apps.filter(F.col("applied_at") < F.lit(FIT_BEFORE).cast("timestamp_ntz"))
    codes = prepare.first_seen_codes(train, CREDIT_CODE_COLUMNS, ["applied_at", "app_id"])
    coded = prepare.apply_first_seen_codes(apps.select("app_id", *CREDIT_CODE_COLUMNS), codes,
                                           CREDIT_CODE_COLUMNS)
    return coded.select("app_id", *CREDIT_CODE_COLUMNS)


def approx_median_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision scores with nulls filled by an approximate median."""
    rows = read_table(spark, data_dir, DECISIONS).select("decision_id", "model_id", "score")
    fill = rows.agg(F.percentile_approx("score", 0.5, APPROX_MEDIAN_ACCURACY).alias("m"))
    return rows.withColumn("_k", F.lit(1)).join(F.broadcast(fill.withColumn("_k", F.lit(1))), "_k").select(
        "decision_id", "model_id", F.coalesce(F.col("score"), F.col("m")).alias("score"))


# ---------------------------------------------------------------------------
# Profiles.

def census_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Column profile of the raw census table; writes a 5-row preview."""
    census = read_table(spark, data_dir, CENSUS)
    out_dir = out_dir or run_folder(spark, "profile_table")
    census.limit(PREVIEW_ROWS).write.mode("overwrite").parquet(f"{out_dir}/preview")
    return profile.column_profile(census)


def decisions_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row and null counts, approximate distinct counts, of the decision log."""
    return profile.approx_column_profile(read_table(spark, data_dir, DECISIONS))


def target_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed target column per stored record table."""
    rows = []
    for name in RECORD_TABLES:
        target, n = profile.guess_target(read_table(spark, data_dir, name))
        rows.append((name, target, n))
    return spark.createDataFrame(rows, "table_name string, target string, n_distinct bigint")


def credit_task_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every credit column: distinct count, and the task under both rules."""
    return profile.detect_tasks(read_table(spark, data_dir, CREDIT))


def analyze_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile each record table, propose a target and its task.

    Writes each table's column profile and a 5-row preview to ``out_dir``.
    """
    out_dir = out_dir or run_folder(spark, "analyze_upload")
    rows = []
    for name in RECORD_TABLES:
        df = read_table(spark, data_dir, name)
        prof = profile.column_profile(df).withColumn("table_name", F.lit(name))
        prof.write.mode("overwrite").parquet(f"{out_dir}/profile/table_name={name}")
        df.limit(PREVIEW_ROWS).write.mode("overwrite").parquet(f"{out_dir}/preview/{name}")
        target, n = profile.guess_target(df)
        dtype = dict((f.name, f.dataType) for f in df.schema.fields).get(target)
        n_rows = spark.read.parquet(f"{out_dir}/profile/table_name={name}").select("n_rows").first()[0]
        rows.append((name, n_rows, len(df.columns), target, profile.task_for(dtype, n)))
    return spark.createDataFrame(
        rows, "table_name string, n_rows bigint, n_columns int, target string, task string")
