"""Spelling variants: frequent words and the rarer ones that differ from them by one letter.

Words one edit apart share their first or their last half, so only those that
do are compared.  Each such group is a sorted list, over which the rows of the
edit matrix are computed depth by depth: words whose common prefixes with
their neighbours in the list reach that depth share one row per searched word,
cut to the three cells around the diagonal.  Once all three exceed one edit,
the whole range of words with that prefix is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import dealt_groups, stored, text_batches, whole_groups

LETTERS = r"[A-Za-zÀ-ÿ]+"
_LOWER = {c: c + 32 for c in range(65, 91)}
#: Distinct words that a task counts before it hands them on.
COUNTED = 300_000
#: Words of a group that are compared at a time; larger groups are dealt out in pairs of parts.
PART = 20_000


def lower_ascii(word: str) -> str:
    """The word with only A to Z in lower case."""
    return word.lower() if word.isascii() else word.translate(_LOWER)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts: runs of Latin letters, A to Z in lower case."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs, found = re.compile(LETTERS).findall, Counter()

        def so_far() -> pd.DataFrame:
            merged: Counter = Counter()
            for run, n in found.items():
                merged[lower_ascii(run)] += n
            found.clear()
            return pd.DataFrame({"word": list(merged), "n": np.array(list(merged.values()), dtype=np.int64)})

        for batch in batches:
            for text in batch["text"]:
                found.update(runs(text or ""))
                if len(found) > COUNTED:
                    yield so_far()
        yield so_far()

    parts = text_batches(docs).select("text").mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _adjacent_prefixes(codes: np.ndarray, first: np.ndarray, sizes: np.ndarray, new_list: np.ndarray) -> np.ndarray:
    """Length of the prefix that each word shares with the one before it; -1 at the start of a list."""
    shared = np.where(new_list, -1, 0)
    at, depth = np.flatnonzero(~new_list), 0
    while len(at):
        at = at[(sizes[at] > depth) & (sizes[at - 1] > depth)]
        at = at[codes[first[at] + depth] == codes[first[at - 1] + depth]]
        depth += 1
        shared[at] = depth
    return shared


def one_edit_apart(words: list[str], lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of words of the same list that differ by one inserted, deleted or replaced code point.

    ``words`` are distinct within a list and sorted; ``lists`` numbers their lists in ascending order.  Both
    orders of a pair are returned.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass") + bytes(8), dtype=np.uint32)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    first = np.r_[0, np.cumsum(sizes)[:-1]]
    starts = np.r_[True, lists[1:] != lists[:-1]]
    shared = _adjacent_prefixes(codes, first, sizes, starts)
    bounds = np.r_[np.flatnonzero(starts), len(words)]
    number = np.cumsum(starts) - 1
    # A state: a searched word, a range of the list, and the matrix cells before, on and after the diagonal.
    word, low, high = np.arange(len(words)), bounds[number], bounds[number + 1]
    before, on, after = (np.full(len(words), n, dtype=np.int8) for n in (9, 0, 1))
    found, depth = [], 0
    while len(word):
        ends = sizes[low] == depth
        edits = np.select([sizes[word] == depth - 1, sizes[word] == depth, sizes[word] == depth + 1], [before, on, after], 9)
        hit = ends & (edits == 1)
        found.append((word[hit], low[hit]))
        low = low + ends
        left = low < high
        word, low, high, before, on, after = (x[left] for x in (word, low, high, before, on, after))
        if (high - low > 1).any():
            cuts = np.flatnonzero(shared <= depth)
            a, b = np.searchsorted(cuts, low, "right"), np.searchsorted(cuts, high, "left")
            pieces = b - a + 1
            of = np.repeat(np.arange(len(word)), pieces)
            nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            cut = np.r_[cuts, len(words)]
            low, high = (np.where(nth == 0, low[of], cut[np.maximum(a[of] + nth - 1, 0)]),
                         np.where(nth == pieces[of] - 1, high[of], cut[np.minimum(a[of] + nth, len(cuts))]))
            word, before, on, after = (x[of] for x in (word, before, on, after))
        char, size = codes[first[low] + depth], sizes[word]
        own = first[word] + depth
        cell = lambda reach, *ways: np.where(size >= reach, np.minimum.reduce(ways), 9).astype(np.int8)
        behind = cell(depth, before + (codes[np.maximum(own - 1, 0)] != char), on + 1)
        level = cell(depth + 1, on + (codes[np.minimum(own, len(codes) - 1)] != char), after + 1, behind + 1)
        ahead = cell(depth + 2, after + (codes[np.minimum(own + 1, len(codes) - 1)] != char), level + 1)
        alive = np.minimum(np.minimum(behind, level), ahead) <= 1
        word, low, high, before, on, after = (x[alive] for x in (word, low, high, behind, level, ahead))
        depth += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (word, word)


def _near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For the words of each place, the number of near ones and the most frequent of them."""
    for rows in whole_groups(batches, "place", PART):
        lists = np.cumsum((rows["place"] != rows["place"].shift()) | (rows["key"] != rows["key"].shift())).to_numpy()
        a, b = one_edit_apart(rows["text"].tolist(), lists)
        size, part, head = rows["size"].to_numpy(), rows["part"].to_numpy(), pd.factorize(rows["head"])[0]
        # A pair counts where its shorter word has the group's length, and only once if both its halves are shared.
        short = rows["short"].to_numpy()
        real = (np.minimum(size[a], size[b]) == short[a]) & ((part[a] != part[b]) | rows["alone"].to_numpy()[a])
        real &= ~rows["backwards"].to_numpy()[a] | (head[a] != head[b])
        a, b = a[real], b[real]
        n, rank = rows["n"].to_numpy(), np.argsort(np.argsort(rows["word"].to_numpy(), kind="stable"))
        order = np.lexsort((rank[b], -n[b], a))
        a, b = a[order], b[order]
        best = np.flatnonzero(np.r_[True, a[1:] != a[:-1]][:len(a)])
        yield pd.DataFrame({"word": rows["word"].to_numpy()[a[best]], "n_near": np.diff(np.r_[best, len(a)]),
                            "near_n": n[b[best]], "near": rows["word"].to_numpy()[b[best]]})


def near_words(words: DataFrame, min_chars: int = 6) -> DataFrame:
    """Per ``word`` with near ones their number ``n_near``, and the most frequent ``near`` with its ``near_n``.

    ``words`` has distinct words of at least ``min_chars`` code points and their counts ``n``.
    """
    size = F.char_length("word")
    groups = []
    for longer in (0, 1):
        short = size - longer
        half = F.floor(short / 2).cast("int")
        head = F.substring("word", F.lit(1), half)
        for backwards in (False, True):
            text = F.reverse("word") if backwards else F.col("word")
            key = F.concat_ws(" ", short, F.lit(backwards), F.substring(text, F.lit(1), short - half if backwards else half))
            groups.append(F.struct(key.alias("key"), text.alias("text"), short.alias("short"), head.alias("head"),
                                   F.lit(backwards).alias("backwards")))
    listed = (words.withColumn("size", size).withColumn("group", F.explode(F.array(*groups)))
              .select("word", "n", "size", "group.*").where(F.col("short") >= min_chars))
    placed = dealt_groups(listed, "key", "word", PART).repartition("place").sortWithinPartitions("place", "key", "text")
    found = placed.mapInPandas(_near, "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("near")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its chain of forms ends in; each step doubles the reach."""
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        reached = moved.drop("moved")


def spelling_forms(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The words of all texts with the more frequent spelling each may stand for.

    Words have ``min_chars`` code points and ``min_count`` occurrences ``n`` at
    least.  ``form`` is the most frequent word one edit away (the first in
    code-point order on ties) if it occurs ``ratio`` times as often, and
    ``form_n`` its count; ``root`` is where the chain of forms ends, the word
    itself without one.  ``n_near`` counts all words one edit away.  Null and
    empty texts have no words, repeated rows count each time, and without words
    the result is empty.
    """
    words = stored(word_counts(docs).where((F.char_length("word") >= min_chars) & (F.col("n") >= min_count)))
    near = stored(words.join(near_words(words, min_chars), "word", "left")
                  .withColumn("is_form", F.coalesce(F.col("near_n") >= ratio * F.col("n"), F.lit(False)))
                  .select("word", F.when(F.col("is_form"), F.col("near")).alias("form"), "n",
                          F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                          F.when(F.col("is_form"), F.col("near_n")).alias("form_n")))
    return near.join(_roots(near.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
