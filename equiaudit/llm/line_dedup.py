"""Reversible removal of lines that several documents share.

The index of a corpus counts, per line, the documents that hold it.  Counts
add up, so documents can be inserted and deleted at any time; lines whose
count falls back to one are no longer shared, and return to the document that
still has them.  Compact cuckoo filters over the shared lines, one per shard of
the key space, let a scan pass over the many lines that occur once; only the
rest is compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import join_hot_keys, stored, text_batches, whole_text

#: Code points from which on a line counts as shared content.
MIN_CHARS = 10
#: Keys per filter, and the bytes of filters that may be sent to every executor.
SHARD_KEYS = 200_000
MAX_BROADCAST = 64 << 20
#: Lines that are held against one copy of their shard's filter.
SHARD_LINES = 5_000_000


class CuckooFilter:
    """Set of 64-bit hashes kept as 16-bit tags in two possible buckets of four slots each.

    ``slots`` is the whole state.  Lookups never miss a member; about one in
    8,000 others passes.  Only members may be removed.
    """

    KICKS = 500

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter with the hashes, at most three quarters full; it grows until all fit."""
        n = 1 << max(2, int(np.ceil(np.log2(max(len(hashes), 1) / 3))))
        while True:
            made = cls(np.zeros((n, 4), dtype=np.uint16))
            if made.insert(hashes):
                return made
            n *= 2

    @classmethod
    def from_bytes(cls, slots: bytes) -> CuckooFilter:
        return cls(np.frombuffer(slots, dtype=np.uint16).reshape(-1, 4).copy())

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = np.asarray(hashes, dtype=np.int64).view(np.uint64)
        tags = ((hashes >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return tags, first, self._other(first, tags)

    def _other(self, bucket, tag):
        return bucket ^ ((np.asarray(tag, dtype=np.int64) * 0x5BD1) & (len(self.slots) - 1))

    def insert(self, hashes: np.ndarray) -> bool:
        """Add hashes that are not members yet; False when the filter is too full."""
        tags, first, _ = self._places(hashes)
        order = np.argsort(first, kind="stable")
        tags, first = tags[order], first[order]
        rank = np.arange(len(first)) - np.searchsorted(first, first)
        self.slots = np.sort(self.slots, axis=1)[:, ::-1].copy()
        used = (self.slots != 0).sum(axis=1)
        fits = rank + used[first] < 4
        self.slots[first[fits], (rank + used[first])[fits]] = tags[fits]
        return all(self._kick(int(b), int(t)) for b, t in zip(first[~fits], tags[~fits]))

    def _kick(self, bucket: int, tag: int) -> bool:
        for turn in range(self.KICKS):
            for at in (bucket, int(self._other(bucket, tag))):
                free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = tag
                    return True
            bucket = int(self._other(bucket, tag))
            slot = turn % 4
            tag, self.slots[bucket, slot] = int(self.slots[bucket, slot]), tag
        return False

    def remove(self, hashes: np.ndarray) -> None:
        for tag, *places in zip(*self._places(hashes)):
            at = next(p for p in places if (self.slots[p] == tag).any())
            self.slots[at, np.flatnonzero(self.slots[at] == tag)[0]] = 0

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, first, other = self._places(hashes)
        return ((self.slots[first] == tags[:, None]) | (self.slots[other] == tags[:, None])).any(axis=1)


@dataclass
class LineIndex:
    """``counts``: per line key, the documents that hold it.  ``filters``: per shard, the shared keys."""
    counts: DataFrame
    filters: DataFrame
    n_shards: int


def line_key(line: bytes) -> bytes | None:
    """Digest of a line without outer white space, A-Z in lower case; None for lines too short to share.

    ``bytes.strip`` and ``bytes.lower`` touch ASCII characters only.
    """
    plain = line.strip().lower()
    long_enough = len(plain) >= MIN_CHARS and len(plain.decode("utf-8", "surrogatepass")) >= MIN_CHARS
    return hashlib.md5(plain).digest() if long_enough else None


def _lines(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split(b"\n")


def document_lines(docs: DataFrame) -> DataFrame:
    """Each document's distinct line keys as rows (doc_id, key)."""
    keys = F.pandas_udf(lambda texts: pd.Series(
        [list({k for k in map(line_key, _lines(t)) if k}) for t in texts], dtype=object), "array<binary>")
    return text_batches(docs).select("doc_id", F.explode(keys(whole_text())).alias("key"))


def _sharded(keys: DataFrame, n_shards: int) -> DataFrame:
    return (keys.withColumn("hash", F.xxhash64("key"))
            .withColumn("shard", F.pmod(F.shiftright("hash", 24), F.lit(n_shards)).cast("int")))


def _indexed(counts: DataFrame) -> LineIndex:
    """An index with filters made from the counts."""
    shared = counts.where("n_docs > 1")
    n_shards = max(1, -(-shared.count() // SHARD_KEYS))

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.of(keys["hash"].to_numpy())
        return pd.DataFrame({"shard": keys["shard"].iloc[:1], "slots": [made.slots.tobytes()]})

    filters = (_sharded(shared, n_shards).select("shard", "hash")
               .groupBy("shard").applyInPandas(build, "shard int, slots binary"))
    return LineIndex(counts, stored(filters), n_shards)


def index_documents(docs: DataFrame) -> LineIndex:
    """The index of a table of documents."""
    return _indexed(stored(document_lines(docs).groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"))))


def _changed(index: LineIndex, docs: DataFrame, sign: int) -> LineIndex:
    """Counts with those of ``docs`` added or taken off, and filters with the keys that became or ceased to be shared."""
    change = document_lines(docs).groupBy("key").agg((sign * F.count(F.lit(1))).alias("n_docs"))
    total = stored(index.counts.withColumn("before", F.col("n_docs"))
                   .unionByName(change.withColumn("before", F.lit(0).cast("long")))
                   .groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.sum("before").alias("before")))
    counts = total.where("n_docs > 0").select("key", "n_docs")
    moved = _sharded(total.where("(before > 1) <> (n_docs > 1)"), index.n_shards) \
        .select("shard", "hash", (F.col("n_docs") > 1).alias("shared"))

    def update(filters: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter.from_bytes(filters["slots"].iloc[0]) if len(filters) else CuckooFilter.of(np.array([]))
        held.remove(keys["hash"][~keys["shared"]].to_numpy())
        fits = held.insert(keys["hash"][keys["shared"]].to_numpy())
        shard = (filters if len(filters) else keys)["shard"].iloc[:1]
        return pd.DataFrame({"shard": shard, "slots": [held.slots.tobytes() if fits else None]})

    filters = stored(index.filters.groupBy("shard").cogroup(moved.groupBy("shard"))
                     .applyInPandas(update, "shard int, slots binary"))
    if filters.where("slots is null").isEmpty():
        return LineIndex(counts, filters, index.n_shards)
    return _indexed(counts)


def insert_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with new documents added."""
    return _changed(index, docs, 1)


def delete_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index without documents that were in it; the counts become what they were before them."""
    return _changed(index, docs, -1)


def _passed_by_shard(lines: DataFrame, index: LineIndex) -> DataFrame:
    """The lines that their shard's filter lets through, each sent to where that filter is.

    Shards with many lines are cut into parts with a copy of the filter each,
    so a line that very many documents hold does not fill one task.
    """
    lines = stored(_sharded(lines, index.n_shards))
    parts = lines.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SHARD_LINES).cast("int").alias("parts"))
    filters = index.filters.join(parts, "shard").select(
        "shard", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "slots",
        # Without nulls whole numbers stay whole numbers in pandas.
        F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("hash"))
    dealt = lines.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    together = filters.unionByName(dealt.drop("parts"), allowMissingColumns=True)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, held = None, None
        for batch in batches:
            for own, rows in batch.groupby(["shard", "part"], sort=False):
                if own != place:
                    place, held = own, None
                if rows["slots"].iloc[0] is not None:
                    held, rows = CuckooFilter.from_bytes(rows["slots"].iloc[0]), rows.iloc[1:]
                if held is not None and len(rows):
                    yield rows.loc[held.contains(rows["hash"].to_numpy()), ["doc_id", "key"]]

    # Each part's filter comes before its lines.
    return (together.repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("slots").isNull())
            .mapInPandas(check, "doc_id long, key binary"))


def _possibly_shared(lines: DataFrame, index: LineIndex) -> DataFrame:
    """The lines that their shard's filter lets through; filters too large to send to every executor stay in place."""
    size = index.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    if size > MAX_BROADCAST:
        return _passed_by_shard(lines, index)
    sent = lines.sparkSession.sparkContext.broadcast({r.shard: bytes(r.slots) for r in index.filters.collect()})

    def passes(hashes: pd.Series, shards: pd.Series) -> pd.Series:
        found = np.zeros(len(hashes), dtype=bool)
        for shard in set(shards) & set(sent.value):
            own = (shards == shard).to_numpy()
            found[own] = CuckooFilter.from_bytes(sent.value[shard]).contains(hashes.to_numpy()[own])
        return pd.Series(found)

    return (_sharded(lines, index.n_shards).where(F.pandas_udf(passes, "boolean")("hash", "shard"))
            .select("doc_id", "key"))


def _without(text: str, dropped: set[bytes]) -> tuple[str, int]:
    """The text without the lines of the given keys, and their number."""
    lines = _lines(text)
    kept = [line for line in lines if line_key(line) not in dropped]
    return b"\n".join(kept).decode("utf-8", "surrogatepass"), len(lines) - len(kept)


def drop_shared_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """``docs`` with each shared line left only in the smallest ``doc_id`` that holds it.

    ``text`` becomes the lines kept, joined by newlines; ``n_lines`` and
    ``n_dropped`` are added or replaced.  ``index`` covers at least ``docs`` and
    is built from them when absent.  Lines under ten characters always stay, as
    do repeats inside the document that keeps the line.  A null or empty text is
    one empty line.  Rows with the same ``doc_id`` are one document; those
    without one lose nothing and claim nothing.
    """
    index = index or index_documents(docs)
    known = docs.where(F.col("doc_id").isNotNull())
    lines = stored(_possibly_shared(document_lines(known), index))
    owners = stored(lines.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"),
                                             F.count(F.lit(1)).alias("n_rows"))
                    .where("owner < last").drop("last"))
    dropped = (join_hot_keys(lines, owners, "key").where("doc_id > owner")
               .groupBy("doc_id").agg(F.collect_set("key").alias("dropped lines")))

    def clean(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, 0) if k is None else _without(t, {bytes(x) for x in k}) for t, k in zip(texts, keys)],
                            columns=["text", "n_dropped"])

    cleaned = F.pandas_udf(clean, "text string, n_dropped long")(whole_text(), F.col("dropped lines"))
    n_lines = F.char_length(whole_text()) - F.char_length(F.replace(whole_text(), F.lit("\n"), F.lit(""))) + 1
    return (docs.join(dropped, "doc_id", "left").withColumn("n_lines", n_lines.cast("long"))
            .withColumn("cleaned lines", cleaned)
            .withColumns({"text": F.col("cleaned lines.text"), "n_dropped": F.col("cleaned lines.n_dropped")})
            .drop("cleaned lines", "dropped lines"))
