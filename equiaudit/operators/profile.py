"""Table profiles: counts, nulls, distinct values, target and task guesses.

Profiles are aggregates: one pass gives every column's null and distinct
counts, and the result (one row per column) is unpivoted.  Distinct counts
compare values exactly (case, blanks and markers are values like any other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

# Lower-cased column names that mark a target column.
TARGET_NAMES = ("target", "label", "class", "y", "outcome", "response", "income")
# A non-float column with fewer distinct values than this can serve as a target.
TARGET_MAX_DISTINCT = 30
# Classification when the target is text or has at most this many values.
CLASSIFICATION_MAX_DISTINCT = 15
# The analysis page's cut: more distinct values than this means regression.
PAGE_REGRESSION_ABOVE = 20
# Distinct counts at or below this are made exact in the approximate profile.
EXACT_DISTINCT_LIMIT = 1000
APPROX_RSD = 0.01


def type_name(dtype) -> str:
    """SQL type name of a Spark type, such as BIGINT, INT or STRING."""
    return dtype.simpleString().upper()


def _long_values(df: DataFrame, names: list[str]) -> DataFrame:
    """One row per (row, column): the column's index and its value as text.

    Casting to text keeps values distinct exactly: Spark renders every
    primitive value (including doubles and timestamps) unambiguously.
    """
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), F.col(n).cast("string").alias("v")) for i, n in enumerate(names)
    ])).alias("e")).select("e.idx", "e.v")


def distinct_counts(df: DataFrame, names: list[str]) -> dict[str, int]:
    """Exact distinct non-null counts of ``names``, read as one small table.

    Distinct (column, value) pairs are found by a shuffled aggregate with
    map-side combining, then counted per column.
    """
    if not names:
        return {}
    pairs = _long_values(df, names).filter(F.col("v").isNotNull()).select("idx", "v").distinct()
    got = {r["idx"]: r["n"] for r in pairs.groupBy("idx").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {n: got.get(i, 0) for i, n in enumerate(names)}


def approx_distinct_counts(df: DataFrame, names: list[str], rsd: float = APPROX_RSD) -> dict[str, int]:
    """HyperLogLog++ estimates of the distinct non-null counts of ``names``."""
    if not names:
        return {}
    got = {r["idx"]: r["n"] for r in _long_values(df, names).groupBy("idx").agg(
        F.approx_count_distinct("v", rsd).alias("n")).collect()}
    return {n: got.get(i, 0) for i, n in enumerate(names)}


def _null_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)]).collect()[0]
    n = row["_rows"]
    return n, {f.name: n - row[f"_nn{i}"] for i, f in enumerate(df.schema.fields)}


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, position, data_type, n_rows, n_nulls, n_distinct.

    Two passes: null counts in one narrow aggregate, distinct counts through
    the (column, value) pairs.  The result has one row per column.
    """
    fields = df.schema.fields
    n_rows, nulls = _null_counts(df)
    distinct = distinct_counts(df, [f.name for f in fields])
    rows = [(f.name, i + 1, type_name(f.dataType), n_rows, nulls[f.name], distinct[f.name])
            for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, position int, data_type string, n_rows bigint, n_nulls bigint, "
              "n_distinct bigint")


def approx_column_profile(df: DataFrame, rsd: float = APPROX_RSD,
                          exact_limit: int = EXACT_DISTINCT_LIMIT) -> DataFrame:
    """Exact row and null counts with approximate distinct counts.

    One pass gives row and null counts, one more a HyperLogLog++ estimate per
    column.  Columns whose estimate is at most ``exact_limit`` are counted
    exactly in a last pass, which is cheap because such columns have few
    values.  Returns column_name, position, n_rows, n_nulls, n_distinct_approx.
    """
    fields = df.schema.fields
    names = [f.name for f in fields]
    n_rows, nulls = _null_counts(df)
    approx = approx_distinct_counts(df, names, rsd)
    exact = distinct_counts(df, [n for n in names if approx[n] <= exact_limit])
    rows = [(n, i + 1, n_rows, nulls[n], exact.get(n, approx[n])) for i, n in enumerate(names)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, position int, n_rows bigint, n_nulls bigint, n_distinct_approx bigint")


def _is_float(dtype) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def guess_target(df: DataFrame) -> tuple[str | None, int | None]:
    """Propose a target column and its distinct non-null count.

    First a column named like a target, in table order; else the first
    non-float column with fewer than 30 distinct non-null values; else none.
    Candidates are screened with an approximate count; only those that could
    be small are counted exactly.
    """
    fields = df.schema.fields
    by_name = next((f.name for f in fields if f.name.lower() in TARGET_NAMES), None)
    if by_name is not None:
        return by_name, distinct_counts(df, [by_name])[by_name]
    candidates = [f.name for f in fields if not _is_float(f.dataType)]
    est = approx_distinct_counts(df, candidates)
    # With a 1% relative deviation an estimate of twice the limit rules a column out.
    possible = [c for c in candidates if est[c] < 2 * TARGET_MAX_DISTINCT]
    exact = distinct_counts(df, possible)
    for c in candidates:
        if c in exact and exact[c] < TARGET_MAX_DISTINCT:
            return c, exact[c]
    return None, None


def task_for(dtype, n_distinct: int | None) -> str | None:
    """'classification' for text or at most 15 values, else 'regression'."""
    if n_distinct is None:
        return None
    if isinstance(dtype, StringType) or n_distinct <= CLASSIFICATION_MAX_DISTINCT:
        return "classification"
    return "regression"


def detect_tasks(df: DataFrame) -> DataFrame:
    """Per column: distinct count and the task it implies under both rules."""
    prof = column_profile(df).select("column_name", "position", "data_type", "n_distinct")
    is_text = F.col("data_type") == "STRING"
    task = F.when(is_text | (F.col("n_distinct") <= CLASSIFICATION_MAX_DISTINCT),
                  F.lit("classification")).otherwise(F.lit("regression"))
    page = F.when(F.col("n_distinct") > PAGE_REGRESSION_ABOVE, F.lit("regression")).otherwise(
        F.lit("classification"))
    return prof.select("column_name", "n_distinct", task.alias("task"), page.alias("page_task"))
