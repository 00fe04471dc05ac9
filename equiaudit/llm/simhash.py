"""Near duplicates by SimHash fingerprints that differ in few bits.

Candidates come from anchor points.  A covering code has a code word within
some radius of every bit string, so two strings at distance ``d`` meet at a
code word within that radius plus ``d``.  Fingerprints are cut into two halves
of 32 bits: where two differ in at most 3 bits, one half differs in at most 1.
The anchors of a half are the words of the Hamming code of length 31 with one
free bit, which has radius 1; each half goes to all anchors within 2, at most
17.  Fingerprints at one anchor are compared over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import join_hot_keys, stored, text_batches, words_of
from equiaudit.llm.components import component_labels

SEED = 42
MAX_BITS = 3
#: Fingerprints of an anchor that one task compares at a time; larger anchors are dealt out in pairs of parts.
PART = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words."""
    words = [w.lower() for w in words_of(text)]
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(size)))),
                         dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def _syndromes(half: np.ndarray) -> np.ndarray:
    """XOR of the positions (1 to 31) of the bits set in the low 31 bits: the bit to flip for the nearest code word."""
    total = np.zeros(len(half), dtype=np.int64)
    for position in range(1, 32):
        total ^= np.where(half >> (position - 1) & 1, position, 0)
    return total


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For 32-bit numbers, all anchors within two bits: (index of the number, anchor)."""
    rows = np.arange(len(half))
    syndrome = _syndromes(half)
    flip = np.where(syndrome > 0, np.int64(1) << np.maximum(syndrome - 1, 0), 0)
    nearest, free = half ^ flip, np.int64(1) << 31
    found = [(rows, nearest), (rows, nearest ^ free)]
    for first in range(1, 32):
        second = first ^ syndrome
        pair = (syndrome > 0) & (second > first)
        found.append((rows[pair], half[pair] ^ (1 << (first - 1)) ^ (np.int64(1) << (second[pair] - 1))))
    return tuple(np.concatenate(x) for x in zip(*found))


def _replicated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        value = batch["fingerprint"].to_numpy()
        for side in (0, 1):
            rows, anchor = anchors((value >> (32 * side)) & 0xFFFFFFFF)
            yield pd.DataFrame({"anchor": anchor | side << 32, "fingerprint": value[rows]})


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits


def group_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join every chain of near values, one fewer than the values joined.

    Each value is compared with those not reached yet, so a crowd of near copies costs little.
    """
    rest = np.unique(values)
    while len(rest):
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            near = _near(rest, reached.pop(), max_bits)
            if near.any():
                yield np.full(near.sum(), root), rest[near]
                reached.extend(rest[near])
                rest = rest[~near]


def anchor_links(keys: np.ndarray, values: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        yield from group_links(values[start:start + size], max_bits)
    left = np.repeat(np.where(sizes > 16, 0, sizes), sizes) - (np.arange(len(keys)) - np.repeat(starts, sizes))
    for step in range(1, 16):
        at = np.flatnonzero(left > step)
        if not len(at):
            break
        near = _near(values[at], values[at + step], max_bits)
        yield values[at[near]], values[at[near] + step]


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, each within ``max_bits``, that connect all that are linked.

    Not every linked pair is listed: chains of links are kept whole, not all
    shortcuts within them.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the anchors cover distances up to {MAX_BITS} bits")
    placed = fingerprints.select("fingerprint").mapInPandas(_replicated, "anchor long, fingerprint long")
    crowded = (placed.groupBy("anchor").count().where(F.col("count") > PART)
               .select("anchor", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda p: F.least(p, part) * F.col("parts") + F.greatest(p, part))
    dealt = (placed.join(crowded, "anchor", "left")
             .withColumn("pair", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(others)))
             .select(F.xxhash64("anchor", "pair").alias("place"), "fingerprint"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"place": np.array([], dtype=np.int64), "fingerprint": np.array([], dtype=np.int64)})

        def links(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for a, b in anchor_links(rows["place"].to_numpy(), rows["fingerprint"].to_numpy(), max_bits):
                if len(a):
                    yield pd.DataFrame({"a": a, "b": b})

        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            open_place = held["place"] == held["place"].iloc[-1]
            yield from links(held[~open_place])
            held = held[open_place]
        yield from links(held)

    return (dealt.repartition("place").sortWithinPartitions("place")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` per document.

    A component holds the documents that chains of near fingerprints join; its id
    is its smallest ``doc_id``.  Texts of fewer words than a shingle have one of
    all their words.  Null, empty and blank texts have fingerprint zero and are
    linked like any other.  Repeated rows each give their row.
    """
    of = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")
    marked = stored(text_batches(docs).select("doc_id", of("text").alias("fingerprint")))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n_rows")))
    roots = component_labels(near_links(distinct, max_bits))
    labelled = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                .withColumn("root", F.coalesce("root", "fingerprint")))
    first = labelled.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    ids = stored(labelled.join(first, "root").select("fingerprint", "component_id", "n_rows"))
    return (join_hot_keys(marked, ids, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
