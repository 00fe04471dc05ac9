"""Near duplicates by word shingles, found through an inverted index of MinHash signatures.

A signature has one number per coordinate, and two documents agree in a
coordinate as often as their shingle sets overlap.  Documents are posted under
their values in the first coordinates only: two that agree in ``MATCHES`` of
all coordinates must agree in one of these.  Along a posting list, agreements
are counted coordinate by coordinate, and pairs that can no longer reach the
threshold are skipped, as are documents already linked there.  What remains
are groups of candidates, whose full shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import (
    dealt_groups, distinct_words, join_hot_keys, stored, text_batches, text_chunks, whole_groups, whole_text,
)
from equiaudit.llm.components import component_labels

SHINGLE = 3
#: Documents are linked from this overlap on: shared shingles in percent of all that either has.
SIMILARITY = 85
#: Coordinates of a signature, and how many must agree.  A pair at the similarity above has fewer once in 30 million.
COORDINATES = 40
MATCHES = 20
POSTED = COORDINATES - MATCHES + 1
#: Documents of a posting list, and shingles of a group, that are compared at a time; more are dealt out in pairs of parts.
LIST_PART = 4096
SET_PART = 2_000_000

_DRAW = np.random.default_rng(3)
_FACTORS = _DRAW.integers(0, 1 << 63, (2, COORDINATES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def shingle_sets(texts: list[str | None], shingle: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles, A to Z in lower case.

    A text with fewer words is one shingle, one without words has none.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    codes, words = distinct_words(parts)
    own = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=np.uint64, count=len(words))[codes]
    sets, start = [], 0
    for part in parts:
        size = min(shingle, len(part))
        made = np.full(len(part) - size + 1 if part else 0, size, dtype=np.uint64)
        for i in range(size if part else 0):
            made += own[start + i:start + i + len(made)]
            made *= _ORDER[i % 3]
            made ^= made >> np.uint64(29)
        sets.append(np.unique(made))
        start += len(part)
    return sets


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set in each coordinate's own order."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for start in range(0, len(hashes), 4096):
        mixed = (hashes[start:start + 4096, None] ^ _FACTORS[0]) * _FACTORS[1]
        least = np.minimum(least, mixed.min(axis=0))
    return least


def set_number(hashes: np.ndarray) -> int:
    """A signed 64-bit digest of a set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).astype(np.int64))


def _described(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for part in text_chunks(texts):
        for hashes in shingle_sets(part):
            if len(hashes):
                least = signature(hashes)
                postings = (least * _ORDER[0] + np.arange(COORDINATES, dtype=np.uint64))[:POSTED].view(np.int64)
                rows.append((len(hashes), set_number(hashes), postings, least.astype(np.uint8).tobytes()))
            else:
                rows.append((0, None, None, None))
    made = pd.DataFrame(rows, columns=["n_shingles", "node", "postings", "sketch"])
    return made.astype({"node": "Int64"})


def linked_in_lists(keys: np.ndarray, near: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows that join every chain of near rows within each run of equal keys.

    ``near(i, j)`` says of row numbers whether they are near.  A row once reached is not compared again.
    """
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    long = sizes > 16
    for start, size in zip(starts[long], sizes[long]):
        rest = np.arange(start, start + size)
        while len(rest):
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                row = reached.pop()
                hit = near(row, rest)
                yield np.full(hit.sum(), row), rest[hit]
                reached.extend(rest[hit])
                rest = rest[~hit]
    left = np.repeat(np.where(long, 0, sizes), sizes) - (np.arange(len(keys)) - np.repeat(starts, sizes))
    for step in range(1, 16):
        at = np.flatnonzero(left > step)
        if not len(at):
            break
        hit = near(at, at + step)
        yield at[hit], at[hit] + step


def _matching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidate links within the posting lists."""
    half = COORDINATES // 2
    for rows in whole_groups(batches, "place", 50_000):
        sketch = np.frombuffer(b"".join(rows["sketch"]), dtype=np.uint8).reshape(-1, COORDINATES)
        size, node = rows["n_shingles"].to_numpy(), rows["node"].to_numpy()

        def near(i, j: np.ndarray) -> np.ndarray:
            # Sets that differ too much in size cannot overlap enough.
            possible = 100 * np.minimum(size[i], size[j]) >= SIMILARITY * np.maximum(size[i], size[j])
            pick = lambda rows: rows[possible] if np.ndim(rows) else rows
            agree = (sketch[pick(i), :half] == sketch[pick(j), :half]).sum(axis=1)
            open_ = agree >= MATCHES - half
            possible[possible] = open_
            agree = agree[open_] + (sketch[pick(i), half:] == sketch[pick(j), half:]).sum(axis=1)
            possible[possible] = agree >= MATCHES
            return possible

        for a, b in linked_in_lists(rows["place"].to_numpy(), near):
            if len(a):
                yield pd.DataFrame({"a": node[a], "b": node[b]})


def overlap_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between sets that overlap enough, one fewer than the sets that chains of them join.

    The search starts at the set whose shingles most others have: around it, copies of one text are found at once.
    """
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    common = np.add.reduceat(np.bincount(codes)[codes], starts) / sizes
    marked = np.zeros(codes.max() + 1, dtype=bool)
    rest = np.argsort(-common, kind="stable")
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        held, size = None, 0
        while reached and len(rest):
            root = reached.pop()
            if held is None or len(rest) < size / 2:
                held, size = np.concatenate([codes[starts[i]:starts[i] + sizes[i]] for i in rest]), len(rest)
                first, at = np.cumsum(sizes[rest]) - sizes[rest], np.arange(len(rest))
            own = codes[starts[root]:starts[root] + sizes[root]]
            marked[own] = True
            shared = np.add.reduceat(marked[held], first, dtype=np.int64)[at]
            marked[own] = False
            near = 100 * shared >= SIMILARITY * (sizes[root] + sizes[rest] - shared)
            yield from ((int(root), int(i)) for i in rest[near])
            reached.extend(rest[near])
            rest, at = rest[~near], at[~near]


def _confirmed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links within groups of candidates that their full sets confirm."""
    for rows in whole_groups(batches, "place", 1000):
        sets, node = [np.frombuffer(x, dtype=np.uint64) for x in rows["hashes"]], rows["node"].to_numpy()
        bounds = np.r_[np.flatnonzero(np.r_[True, rows["place"].to_numpy()[1:] != rows["place"].to_numpy()[:-1]]), len(rows)]
        found = [(node[a + i], node[a + j]) for a, b in zip(bounds, bounds[1:]) if b - a > 1 for i, j in overlap_links(sets[a:b])]
        yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _in_places(rows: DataFrame) -> DataFrame:
    return rows.repartition("place").sortWithinPartitions("place")


def near_sets(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the nodes of near sets that connect all that are linked.

    ``sets`` has the signature of each node and the ``row`` of ``texts`` that holds its text.
    """
    posted = sets.select("node", "n_shingles", "sketch", F.explode("postings").alias("posting"))
    placed = dealt_groups(posted, "posting", "node", LIST_PART).select("place", "node", "n_shingles", "sketch")
    roots = component_labels(_in_places(placed).mapInPandas(_matching, "a long, b long").distinct())
    groups = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    wanted = sets.join(groups, "node").select("row", "node", "n_shingles", F.col("root").alias("group"))
    hashes = F.pandas_udf(lambda texts: pd.Series(
        [h.tobytes() for part in text_chunks(texts) for h in shingle_sets(part)], dtype=object), "binary")
    full = stored(texts.join(wanted, "row").select("group", "node", "n_shingles", hashes("text").alias("hashes")))
    placed = dealt_groups(full, "group", "node", SET_PART, F.col("n_shingles")).select("place", "node", "hashes")
    return _in_places(placed).mapInPandas(_confirmed, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and whether the document is ``kept``, per document.

    A component holds the documents that chains of near shingle sets join; its id
    is its smallest ``doc_id``, and that document is kept.  Texts with equal sets
    are compared once.  Null, empty and blank texts are linked with nothing, each
    a component of its own.  Repeated rows each give their row; documents
    without an id are linked like others but never lend theirs.
    """
    texts = text_batches(docs).select("doc_id", whole_text().alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    described = F.pandas_udf(_described, "n_shingles long, node long, postings array<long>, sketch binary")
    marked = stored(texts.select("doc_id", "row", described("text").alias("d")).select("doc_id", "row", "d.*"))
    sets = stored(marked.where("node is not null").groupBy("node", "n_shingles", "sketch", "postings").agg(
        F.min("doc_id").alias("first_doc"), F.min("row").alias("row"), F.count(F.lit(1)).alias("n_rows")))
    roots = component_labels(near_sets(texts, sets))
    labelled = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = labelled.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    ids = stored(labelled.join(first, "root").select("node", "component_id", "n_rows"))
    columns = ["doc_id", "n_shingles", "component_id"]
    grouped = join_hot_keys(marked.where("node is not null"), ids, "node").select(columns)
    alone = marked.where("node is null").withColumn("component_id", F.col("doc_id")).select(columns)
    return grouped.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
