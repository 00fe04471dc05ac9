"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiaudit.session import ensure_checkpoint_dir

#: A word is a run of characters other than blank, tab and the line and page breaks.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; ``bytes.split`` cuts at exactly the ASCII white space of ``WORD``."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def whole_text(column: str = "text") -> Column:
    """The text column, null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def text_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """``docs``, with at most ``rows`` of them handed to Python at a time from now on in their session.

    The default of 10,000 suits rows of numbers; that many long texts would not fit a worker's memory.
    """
    conf = docs.sparkSession.conf
    if int(conf.get(BATCH_ROWS)) > rows:
        conf.set(BATCH_ROWS, rows)
    return docs


def stored(frame: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder, with their lineage cut.

    Lost executors cost no recomputation of what came before, and readers of
    the frame do not repeat its work.
    """
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


#: A frequent key has over one in so many rows, so there are fewer such keys than this.
FREQUENT = 1000


def join_hot_keys(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per ``key`` and their number in ``rows``, ``n_rows``.

    Values of frequent keys are sent to wherever their rows lie; only the rest
    is shuffled, so no task gets all rows of a key that a third of them share.
    Both frames are read twice and best stored.
    """
    limit = (values.agg(F.sum("n_rows")).first()[0] or 0) / FREQUENT
    often = F.broadcast(values.where(F.col("n_rows") > limit).drop("n_rows"))
    seldom = values.where(F.col("n_rows") <= limit).drop("n_rows")
    others = rows.join(often.select(key), key, "left_anti")
    return rows.join(often, key).unionByName(others.join(seldom, key))


def dealt_groups(rows: DataFrame, key: str, member: str, limit: int, weight: Column | None = None) -> DataFrame:
    """``rows`` with the ``place`` in which members of one ``key`` are compared, and their ``part`` of it.

    A key whose summed ``weight`` (1 a row unless given) is above ``limit`` is cut
    into parts of about that size by ``member``, and every two parts meet at a
    place of their own, so no task holds more than two.  ``alone`` marks the
    places of one part.  ``rows`` is read twice and best stored.
    """
    weight = F.lit(1) if weight is None else weight
    crowded = (rows.groupBy(key).agg(F.sum(weight).alias("size")).where(F.col("size") > limit)
               .select(key, F.ceil(F.col("size") / limit).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64(member), F.coalesce("parts", F.lit(1))).cast("int")
    with_part = rows.join(crowded, key, "left").withColumn("part", part)
    others = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1), lambda p: F.struct(
        F.least(p, F.col("part")).alias("low"), F.greatest(p, F.col("part")).alias("high")))
    return (with_part.withColumn("pair", F.explode(others))
            .withColumn("place", F.xxhash64(key, "pair.low", "pair.high"))
            .withColumn("alone", F.col("pair.low") == F.col("pair.high")).drop("pair", "parts"))


def whole_groups(batches: Iterable[pd.DataFrame], column: str, rows: int) -> Iterator[pd.DataFrame]:
    """The batches of a partition sorted by ``column``, joined so that each frame holds whole groups and about ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= rows:
            joined = pd.concat(held, ignore_index=True)
            last = (joined[column] == joined[column].iloc[-1]).to_numpy()
            if not last.all():
                yield joined[~last].reset_index(drop=True)
            held, size = [joined[last]], int(last.sum())
    if size:
        yield pd.concat(held, ignore_index=True)


def text_chunks(texts: Iterable[str | None], chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters, which bounds a task's working memory."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def distinct_words(parts: list[list[str]]) -> tuple[np.ndarray, list[str]]:
    """For words listed per text: the number of each word in turn, and the distinct words by number."""
    flat = np.empty(sum(map(len, parts)), dtype=object)
    flat[:] = [word for part in parts for word in part]
    codes, words = pd.factorize(flat)
    return codes, list(words)
