"""Column preparation: imputation, category codes, scaling, binarizing.

Statistics are aggregates over the data; applying them is a projection.
Modes come from value-frequency tables (one row per distinct value), medians
from counts per range of values and codes from sorted ranges, so no single
task ever holds the column's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equiaudit.session import ensure_checkpoint_dir

# Fill for a text column that has no non-null value at all.
NO_MODE_FILL = "NAN"
# Text that stands for null when values are compared as text.
NULL_TEXT = "nan"


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Non-null distinct values of ``col`` with their counts (column ``value``, ``n``)."""
    return (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


#: Ranges that a pass over the data cuts each searched interval into.
RANGES = 4096


def values_at(df: DataFrame, wanted: dict[str, Sequence[int]]) -> dict[str, list[float]]:
    """The values at the given ranks (from 1) of each column's sorted non-null values.

    A pass over the data counts the values per range of each interval that
    holds a wanted rank and continues with the range that the rank falls into,
    until that range is one value.  Only counts and bounds of the ranges reach
    the driver, and no task sorts or holds a column.
    """
    found: dict[tuple[str, int], float] = {}
    # Each searched rank: its interval, and how many values lie below that.
    todo = {(c, rank): (-LARGEST, LARGEST, 0) for c, ranks in wanted.items() for rank in ranks}
    first = True
    while todo:
        spots = sorted({(c, low, high) for (c, _), (low, high, _) in todo.items()})
        cells = []
        for i, (c, low, high) in enumerate(spots):
            v = _finite(c)
            # Halves keep the width of the widest interval finite.
            place = F.lit(0) if first else F.least(F.floor((v / 2 - low / 2) / (high / 2 - low / 2) * RANGES), F.lit(RANGES - 1))
            cells.append(F.when(v.between(low, high), F.struct(F.lit(i).alias("spot"), place.cast("int").alias("range"), v.alias("v"))))
        ranges = df.select(F.explode(F.array_compact(F.array(*cells))).alias("e")).select("e.*").groupBy("spot", "range").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect()
        left = {}
        for (c, rank), (low, high, below) in todo.items():
            for r in sorted((r for r in ranges if spots[r.spot] == (c, low, high)), key=lambda r: r.range):
                if rank <= below + r.n:
                    if r.low == r.high:
                        found[c, rank] = r.low
                    else:
                        left[c, rank] = (r.low, r.high, below)
                    break
                below += r.n
        todo, first = left, False
    return {c: [found[c, rank] for rank in ranks] for c, ranks in wanted.items()}


#: The largest finite DOUBLE.
LARGEST = 1.7976931348623157e308


def _finite(col: str) -> Column:
    """The value as DOUBLE, with infinities as the largest number; null if it is none."""
    v = F.col(col).cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v), F.greatest(F.least(v, F.lit(LARGEST)), F.lit(-LARGEST)))


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict:
    """Exact medians of several numeric columns: the mean of the two middle values, None without any."""
    if not cols:
        return {}
    row = df.agg(*[F.count(_finite(c)).alias(f"n{i}") for i, c in enumerate(cols)]).first()
    counts = {c: row[f"n{i}"] for i, c in enumerate(cols) if row[f"n{i}"]}
    middle = values_at(df, {c: [(n + 1) // 2, n // 2 + 1] for c, n in counts.items()})
    return {c: middle[c][0] / 2 + middle[c][1] / 2 if c in middle else None for c in cols}


def column_modes(df: DataFrame, cols: Sequence[str], no_mode: str = NO_MODE_FILL) -> dict:
    """Most frequent non-null value of several columns (smallest on ties), one job."""
    if not cols:
        return {}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("idx"), F.col(c).cast("string").alias("value")) for i, c in enumerate(cols)
    ])).alias("e")).select("e.idx", "e.value").filter(F.col("value").isNotNull())
    vc = long.groupBy("idx", "value").agg(F.count(F.lit(1)).alias("n"))
    got = {r["idx"]: r["mode"] for r in vc.groupBy("idx").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode")).collect()}
    return {c: got.get(i, no_mode) for i, c in enumerate(cols)}


def imputation_values(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> dict:
    """Medians of ``numeric`` and modes of ``text`` columns ('NAN' when a text
    column has no value); the per-column statistics are read as small tables."""
    return {**column_medians(df, numeric), **column_modes(df, text)}


def impute(df: DataFrame, fills: dict, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Fill nulls; numeric columns become DOUBLE."""
    out = []
    for f in df.schema.fields:
        if f.name in numeric:
            out.append(F.coalesce(F.col(f.name).cast("double"), F.lit(fills[f.name]).cast("double")).alias(f.name))
        elif f.name in text:
            out.append(F.coalesce(F.col(f.name), F.lit(fills[f.name])).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def ranked(rows: DataFrame, order: Sequence[str], column: str = "place") -> DataFrame:
    """``rows`` with their 0-based place in the order of the given columns.

    Rows are dealt out by ranges of the order, numbered within their range and
    shifted by the sizes of the ranges before, so no task sorts them all.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select(
        "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return dealt.withColumn(column, inside).join(F.broadcast(starts), "range").withColumn(
        column, F.col(column) + F.col("start")).drop("range", "start")


def sorted_codes(df: DataFrame, col: str) -> DataFrame:
    """Dictionary of ``col``: each distinct non-null value and its 0-based rank
    in binary sort order (columns ``value``, ``code``)."""
    return ranked(value_counts(df, col).select("value"), ["value"], "code").withColumn("code", F.col("code").cast("int"))


def apply_codes(df: DataFrame, col: str, codes: DataFrame, unseen: int | None = None) -> DataFrame:
    """Replace ``col`` by its code; values missing from the dictionary get ``unseen``.

    The dictionary has one row per distinct value; Spark broadcasts it when
    its measured size is small and shuffles otherwise.
    """
    d = codes.select(F.col("value").alias(f"_v_{col}"), F.col("code").alias(f"_c_{col}"))
    joined = df.join(d, df[col] == d[f"_v_{col}"], "left")
    code = F.col(f"_c_{col}")
    if unseen is not None:
        code = F.coalesce(code, F.lit(unseen))
    return joined.withColumn(col, code.cast("int")).drop(f"_v_{col}", f"_c_{col}")


def first_seen_codes(df: DataFrame, cols: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Category codes in first-seen order, for several text columns at once.

    Null counts as the text 'nan'.  Returns (column, value, code): for each
    column, 0 for the value whose first row comes first in ``order``, 1 for
    the next new one, and so on.  One aggregate finds each value's first
    row; the distinct values are then ranked once, whatever joins them.
    """
    key = F.struct(*[F.col(o) for o in order])
    long = df.select(key.alias("_first"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT)).alias("value"))
        for c in cols])).alias("_e")).select("_first", "_e.column", "_e.value")
    firsts = long.groupBy("column", "value").agg(F.min("_first").alias("_first"))
    placed = ranked(firsts, ["column", "_first"]).checkpoint()
    starts = F.broadcast(placed.groupBy("column").agg(F.min("place").alias("start")))
    return placed.join(starts, "column").select("column", "value", (F.col("place") - F.col("start")).cast("int").alias("code"))


def apply_first_seen_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str],
                           unseen: int = -1) -> DataFrame:
    """Replace each column by its first-seen code; null reads 'nan', unseen gets -1."""
    out = df
    for c in cols:
        d = codes.filter(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"),
                                                      F.col("code").alias(f"_c_{c}"))
        v = F.coalesce(out[c].cast("string"), F.lit(NULL_TEXT))
        out = out.join(d, v == d[f"_v_{c}"], "left").withColumn(
            c, F.coalesce(F.col(f"_c_{c}"), F.lit(unseen)).cast("int")).drop(f"_v_{c}", f"_c_{c}")
    return out


def mean_and_deviation(df: DataFrame, cols: Sequence[str]) -> dict:
    """Mean and population standard deviation of each column's non-null values."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def zscore(col: Column, mean: float | None, dev: float | None) -> Column:
    """(x - mean) / deviation; 0 for a constant column; null stays null."""
    x = col.cast("double")
    if dev is None or mean is None:
        return F.lit(None).cast("double")
    if dev == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(dev)


def binarize_rules(df: DataFrame, cols: Sequence[str]) -> dict:
    """How each column reduces to 0/1, decided from its value counts.

    Returns per column ('identity', None) when every non-null value is 0 or
    1; ('later', text) when there are exactly two distinct texts (null read
    as 'nan'), the later one being 1; ('mode', text) otherwise.
    """
    rules = {}
    for c in cols:
        text = F.coalesce(F.col(c).cast("string"), F.lit(NULL_TEXT))
        numeric = dict(df.dtypes)[c] != "string"
        zero_one = F.col(c).isNull() | F.col(c).isin(0, 1) if numeric else F.lit(False)
        vc = df.groupBy(text.alias("t")).agg(F.count(F.lit(1)).alias("n"),
                                             F.bool_and(zero_one).alias("zo"))
        stats = vc.agg(
            F.count(F.lit(1)).alias("k"),
            F.max("t").alias("top"),
            F.min_by("t", F.struct(-F.col("n"), F.col("t"))).alias("mode"),
            F.bool_and("zo").alias("zero_one"),
        ).collect()[0]
        if stats["zero_one"]:
            rules[c] = ("identity", None)
        elif stats["k"] == 2:
            rules[c] = ("later", stats["top"])
        else:
            rules[c] = ("mode", stats["mode"])
    return rules


def binarize(col: str, rule: tuple[str, str | None]) -> Column:
    kind, value = rule
    c = F.col(col)
    if kind == "identity":
        return F.coalesce(c.cast("int"), F.lit(0))
    text = F.coalesce(c.cast("string"), F.lit(NULL_TEXT))
    return F.when(text == F.lit(value), F.lit(1)).otherwise(F.lit(0))
