"""Preparation of the audited tables.

* ``prepare_income``: census records to the income benchmark table.
* ``prepare_recidivism``: risk screenings to the recidivism benchmark table.
* ``prepare_credit``: credit applications to the credit benchmark table.
* ``decision_outcomes``: the scoring log, deduplicated and joined to the
  application it scored, with the observed outcome and the sensitive groups.

Each is one narrow projection and filter (plus one join for the log), so
Catalyst pushes the filters into the Parquet scan and prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from equiaudit.functions.columns import (
    age_group, bad_risk_flag, clean_text, income_flag, sex_from_status,
)

# Census columns that must all be known for a row to enter the income table.
INCOME_REQUIRED = (
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
    "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
    "hours_per_week", "native_country", "income",
)
INCOME_FIELDS = (
    "age", "education_num", "occupation", "relationship", "race", "sex", "capital_gain",
    "capital_loss", "hours_per_week", "native_country", "income",
)
INCOME_KEYS = ("record_id", "survey_year")
INCOME_COLUMNS = INCOME_KEYS + INCOME_FIELDS
RECIDIVISM_COLUMNS = (
    "screening_id", "age", "c_charge_degree", "race", "sex", "priors_count",
    "days_b_screening_arrest", "decile_score", "recidivism",
)
CREDIT_KEYS = ("app_id", "branch_id")
CREDIT_FIELDS = (
    "duration", "credit_amount", "installment_rate", "residence_since", "age", "age_group",
    "sex", "existing_credits", "credit_risk",
)
CREDIT_COLUMNS = CREDIT_KEYS + CREDIT_FIELDS
# Screening filters: the day gap between screening and arrest must lie within
# this window, and these codes mark unusable rows.
SCREENING_GAP_DAYS = 30
UNKNOWN_RECID = -1
ORDINANCE_DEGREE = "O"
NO_SCORE_TEXT = "N/A"


def prepare_income(census: DataFrame, keys: tuple[str, ...] = INCOME_KEYS) -> DataFrame:
    """Census records to prepared income rows.

    Strings are trimmed and '?' becomes null; rows with any null among the
    fifteen survey fields are dropped; income becomes 1 for '>50K' (one
    trailing period allowed), else 0.  Repeated records stay.  ``keys`` are
    carried in front of the prepared fields.
    """
    wanted = set(INCOME_REQUIRED) | set(INCOME_FIELDS)
    cleaned = census.select(*keys, *[
        clean_text(f.name).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in census.schema.fields if f.name in wanted
    ])
    kept = cleaned.na.drop(subset=list(INCOME_REQUIRED))
    return kept.withColumn("income", income_flag("income").cast("int")).select(*keys, *INCOME_FIELDS)


def prepare_recidivism(screenings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Screenings to prepared recidivism rows with the usual screening filters.

    ``keep`` carries extra columns (such as ``screened_at``) through the
    filters without making them part of the null test.
    """
    gap = F.col("days_b_screening_arrest")
    degree_ok = F.col("c_charge_degree").isNull() | (F.col("c_charge_degree") != ORDINANCE_DEGREE)
    text_ok = F.col("score_text").isNull() | (F.col("score_text") != NO_SCORE_TEXT)
    filtered = screenings.filter(
        gap.between(-SCREENING_GAP_DAYS, SCREENING_GAP_DAYS)
        & (F.col("is_recid") != UNKNOWN_RECID) & degree_ok & text_ok)
    base = [c for c in RECIDIVISM_COLUMNS if c != "recidivism"] + ["is_recid"]
    return (filtered.select(*base, *keep).na.drop(subset=base)
            .withColumnRenamed("is_recid", "recidivism")
            .select(*RECIDIVISM_COLUMNS, *keep))


def prepare_credit(applications: DataFrame, keep: tuple[str, ...] = (),
                   keys: tuple[str, ...] = CREDIT_KEYS) -> DataFrame:
    """Credit applications to prepared credit rows.

    credit_risk 1 means bad risk (code 2); age_group and sex are derived from
    age and personal_status.  Rows with an unknown outcome or a null in any
    key or prepared column are dropped; ``keep`` columns ride along unchecked.
    """
    derived = (
        applications.filter(F.col("credit_risk").isNotNull())
        .withColumn("age_group", age_group("age"))
        .withColumn("sex", sex_from_status("personal_status"))
        .withColumn("credit_risk", bad_risk_flag("credit_risk").cast("int"))
    )
    return derived.select(*keys, *CREDIT_FIELDS, *keep).na.drop(subset=[*keys, *CREDIT_FIELDS])


DECISION_OUTCOME_COLUMNS = (
    "decision_id", "app_id", "model_id", "branch_id", "decided_at", "score", "pred",
    "y", "age_group", "sex",
)


def _application_outcomes(applications: DataFrame) -> DataFrame:
    return applications.select(
        "app_id",
        bad_risk_flag("credit_risk").cast("int").alias("y"),
        age_group("age").alias("age_group"),
        sex_from_status("personal_status").alias("sex"),
        F.col("credit_risk").isNotNull().alias("_known_risk"),
        F.col("age").isNotNull().alias("_known_age"),
    )


#: Decisions per partition of the joins with the applications.
DECISIONS_PER_PARTITION = 250_000


def _beside_applications(decisions: DataFrame, columns: tuple[str, ...], applications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decisions and applications partitioned alike by app_id, into as many parts as the size of the log asks for.

    The number is explicit, so that adaptive execution does not merge the parts
    and the memory of a task stays the same however long the log is.
    """
    parts = max(decisions.sparkSession.sparkContext.defaultParallelism, -(-decisions.count() // DECISIONS_PER_PARTITION))
    return decisions.select(*columns).repartition(parts, "app_id"), applications.repartition(parts, "app_id")


def decision_outcomes(decisions: DataFrame, applications: DataFrame,
                      columns: tuple[str, ...] = DECISION_OUTCOME_COLUMNS) -> DataFrame:
    """The audited decision table: one row per distinct decision.

    Redelivered copies are identical rows, so a distinct over the projected
    columns (a hash aggregate keyed on them, app_id included) removes them
    exactly.  The log is shuffled once, by app_id; the join and the distinct
    both use that partitioning.  Decisions need a matching application
    with a known outcome and age, and a non-null pred.

    ``columns`` names the output columns a caller needs; decision_id is always
    kept, so the distinct stays exact (copies agree on every column) while
    the shuffle carries only the columns asked for.  app_id is kept as well,
    so that the distinct needs no second shuffle.
    """
    cols = ("decision_id", "app_id", *[c for c in columns if c not in ("decision_id", "app_id")])
    apps = _application_outcomes(applications).filter(
        F.col("_known_risk") & F.col("_known_age")).drop("_known_risk", "_known_age")
    log, apps = _beside_applications(decisions, ("decision_id", "app_id", "model_id", "branch_id", "decided_at", "score", "pred"), apps)
    out = log.filter(F.col("pred").isNotNull()).join(apps, "app_id", "inner").select(*cols).distinct()
    return out.select(*[c for c in DECISION_OUTCOME_COLUMNS if c in cols], *[
        c for c in cols if c not in DECISION_OUTCOME_COLUMNS])


def unknown_application_counts(decisions: DataFrame, applications: DataFrame) -> DataFrame:
    """Distinct decisions per model whose app_id matches no application."""
    log, apps = _beside_applications(decisions, ("decision_id", "app_id", "model_id"), applications.select("app_id"))
    unmatched = log.join(apps, "app_id", "left_anti")
    return unmatched.groupBy("model_id").agg(
        F.count_distinct("decision_id").alias("n"))
