"""Sampling a corpus to target shares of its sources, languages and topics.

Iterative proportional fitting works on the table of token counts per
combination of values: each sweep scales the weights to one target after the
other until all hold at once.  A document's probability is its combination's
weight per token, so the expected tokens of the sample match every target.
Rare values that fall short of their share are taken in full and leave the
size of the sample as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiaudit.functions.hashing import unit_uniform
from equiaudit.llm.common import WORD, stored, whole_text

#: Combinations per partition of the fitting, and the most that are broadcast (under 100 bytes each).
CELLS_PER_TASK = 100_000
#: Part of all tokens that a mix has unless the caller says otherwise.
MIX_SIZE = 0.6


def token_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def topic_of(text: Column) -> Column:
    """A coarse topic by surface cues, the first that holds: legal notes, contacts, code and keys, tables, prose."""
    return (F.when(text.rlike("Licen[sc]e|Copyright|[Aa]ll rights reserved"), "legal")
            .when(text.contains("@"), "contacts")
            .when(text.contains("=") | text.contains("{"), "code")
            .when(text.contains(" | "), "tables").otherwise("prose"))


def tempered_shares(cells: DataFrame, column: str, exponent: float) -> DataFrame:
    """Target shares in proportion to each value's tokens to a power: 1 keeps the mix, 0 evens it out."""
    return cells.groupBy(column).agg(F.pow(F.sum("tokens"), exponent).alias("share"))


def _key(column: str) -> Column:
    """The value as text; null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def _full_below(wanted: DataFrame, size: float) -> tuple[float, float]:
    """The room below which values are taken in full, and the tokens per share that the others then get.

    What the full values lack is made up by the others, which may put further values out of reach.
    """
    bar = 0.0
    while True:
        full, part = wanted.agg(F.sum(F.when(F.col("room") < bar, F.col("held")).otherwise(0)),
                                F.sum(F.when(F.col("room") >= bar, F.col("share")).otherwise(0.0))).first()
        level = (size - (full or 0)) / (part or 1.0)
        if level * (1 - 1e-9) <= bar:
            return bar, level
        bar = level * (1 - 1e-9)


def fitted_weights(cells: DataFrame, targets: dict[str, DataFrame], size: float = MIX_SIZE, tolerance: float = 3e-4,
                   max_sweeps: int = 40) -> DataFrame:
    """``cells`` with the ``weight`` in tokens that each gives to a mix with the target shares.

    ``cells`` has one row per combination with its ``tokens``; no weight is
    above them.  A target has its column and a positive ``share``, taken
    relative to those of the values present.  The mix has the part ``size`` of
    all tokens.  A value with fewer tokens than its share of the mix gives all
    it has, and the others share the rest, so a value that just falls short and
    one that just suffices are treated nearly alike.
    """
    n_tasks = max(1, -(-cells.count() // CELLS_PER_TASK))
    size *= cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("full", F.lit(False))
    for column, target in targets.items():
        held = cells.groupBy(column).agg(F.sum("tokens").alias("held")).where("held > 0").join(target, column)
        whole = held.agg(F.sum("share")).first()[0] or 1.0
        values = held.select(column, "held", (F.col("share") / whole).alias("share")).withColumn(
            "room", F.col("held") / F.col("share"))
        bar, level = _full_below(values, size)
        cells = (cells.join(values.select(column, (level * F.col("share")).alias(f"{column} goal"),
                                          (F.col("room") < bar).alias("short")), column, "left")
                 .withColumn("full", F.col("full") | F.coalesce("short", F.lit(False))).drop("short"))
    cells = stored(cells.fillna(0.0).withColumn("weight", F.col("tokens").cast("double")))
    for _ in range(max_sweeps):
        cells = cells.coalesce(n_tasks).withColumn("before", F.col("weight"))
        for column in targets:
            # A merge join of cells in one partition moves nothing; a broadcast in every sweep would fill the executors.
            part = lambda rows, value: F.sum(F.when(rows, F.col(value)).otherwise(0.0))
            mass = cells.groupBy(column).agg(
                part(~F.col("full"), "weight").alias("mass"), part(~F.col("full"), "tokens").alias("free"),
                part(F.col("full"), "tokens").alias("fixed")).hint("merge")
            # Where full combinations use up a value's goal, its others still get half of their even part.
            goal = F.col(f"{column} goal")
            left = F.greatest(goal - F.col("fixed"), goal * F.col("free") / (F.col("free") + F.col("fixed")) / 2)
            factor = F.when(F.col("full"), 1.0).when(F.col("mass") > 0, left / F.col("mass")).otherwise(0.0)
            cells = (cells.join(mass, column).withColumn("weight", F.least(F.col("weight") * factor, "tokens"))
                     .drop("mass", "free", "fixed"))
        cells = stored(cells)
        moved = F.when(F.col("before") > 0, F.abs(F.col("weight") / F.col("before") - 1)).otherwise(0.0)
        if (cells.agg(F.max(moved)).first()[0] or 0.0) <= tolerance:
            break
        cells = cells.drop("before")
    return cells.select(*targets, "tokens", "weight")


def calibrated_sample(docs: DataFrame, exponents: dict[str, float], size: float = MIX_SIZE, seed: int = 17) -> DataFrame:
    """``docs`` with ``n_tokens``, each document's ``probability`` and whether it is ``sampled``.

    ``exponents`` names the columns whose shares are to be met, each tempered by
    its exponent.  The sample has about the part ``size`` of all tokens; values
    too small for their share of it are kept whole, and ``missed_shares`` lists
    them.  The draw is a seeded hash of ``doc_id``, so repeated rows share it.
    Documents whose combination has no token at all (null and empty texts) are kept.  Columns
    of the three added names are replaced.
    """
    docs = docs.withColumn("n_tokens", token_count(whole_text()))
    keys = {c: f"{c} cell" for c in exponents}
    keyed = docs.withColumns({k: _key(c) for c, k in keys.items()})
    cells = stored(keyed.groupBy(*keys.values()).agg(F.sum("n_tokens").alias("tokens")))
    fitted = fitted_weights(cells, {keys[c]: tempered_shares(cells, keys[c], e) for c, e in exponents.items()}, size)
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0)
    rates = fitted.select(*keys.values(), rate.alias("probability"))
    if cells.count() <= CELLS_PER_TASK:
        rates = F.broadcast(rates)
    return (keyed.drop("probability").join(rates, list(keys.values())).drop(*keys.values())
            .withColumn("sampled", unit_uniform(seed, F.col("doc_id")) < F.col("probability")))


def missed_shares(sample: DataFrame, exponents: dict[str, float], tolerance: float = 0.01) -> DataFrame:
    """The values whose expected share of a calibrated sample is off its target by more than ``tolerance`` of it.

    One row per ``column`` and ``value`` with the ``target`` and the ``expected`` share of tokens.
    """
    found = None
    for column, exponent in exponents.items():
        values = sample.groupBy(F.col(column).cast("string").alias("value")).agg(
            F.pow(F.sum("n_tokens"), exponent).alias("target"), F.sum("n_tokens").alias("held"),
            F.sum(F.col("n_tokens") * F.col("probability")).alias("expected")).where("held > 0")
        whole = values.agg(F.sum("target").alias("targets"), F.sum("expected").alias("all"))
        shares = values.crossJoin(F.broadcast(whole)).select(
            F.lit(column).alias("column"), "value", (F.col("target") / F.col("targets")).alias("target"),
            (F.col("expected") / F.col("all")).alias("expected"))
        found = shares if found is None else found.unionByName(shares)
    return found.where(F.abs(F.col("expected") - F.col("target")) > tolerance * F.col("target"))
