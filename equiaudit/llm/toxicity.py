"""Toxicity scores by logistic regression over hashed word features.

Features are the words of a text, their beginnings (which carry the stem of
inflected words), neighbouring pairs and pairs with one word between, each by
a 32-bit hash.  FTRL-Proximal learns one weight per feature: every coordinate
has its own learning rate and the L1 penalty leaves most weights at zero, so
the model is a short list of hashes and weights that any task can hold.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.functions.hashing import seeded_hash
from equiaudit.llm.common import distinct_words, stored, text_batches, text_chunks, whole_text

_WORD = re.compile(r"\w+")
STEM_SIZES = (4, 5, 6)
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@dataclass
class Ftrl:
    """Settings of the learner; about ``max_rows`` labelled texts of ``max_chars`` characters in all are drawn for it."""
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    epochs: int = 4
    min_texts: int = 3
    max_rows: int = 6_000
    max_chars: int = 25_000_000
    seed: int = 11


@dataclass
class Weights:
    """Hashes of the features with a weight, in order, their weights, and the bias."""
    features: np.ndarray
    values: np.ndarray
    bias: float


def _hashes(names: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(n) for n in names), dtype=np.uint64, count=len(names))


def _among(wanted: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is one of the sorted ``wanted`` ones."""
    if not len(wanted):
        return np.zeros(len(hashes), dtype=bool)
    return wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes


def text_features(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text as (index of the text, hash), only ``wanted`` hashes if given.

    Words, stems and pairs are hashed once per distinct word.
    """
    parts = [_WORD.findall(t.lower()) for t in texts]
    text = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    codes, words = distinct_words(parts)
    own = _hashes(list(words))
    found = []

    def keep(rows: np.ndarray, hashes: np.ndarray) -> None:
        if wanted is not None:
            hit = _among(wanted, hashes)
            rows, hashes = rows[hit], hashes[hit]
        found.append((rows, hashes))

    def short(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.uint32)

    keep(text, short(own)[codes])
    for size in STEM_SIZES:
        longer = np.fromiter((len(w) > size for w in words), dtype=bool, count=len(words))
        stems = np.zeros(len(words), dtype=np.uint32)
        stems[longer] = short(_hashes([f"{w[:size]}*" for w, more in zip(words, longer) if more]))
        has = longer[codes]
        keep(text[has], stems[codes[has]])
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        keep(text[gap:][same], short(own[codes[:-gap]] * _ODD[0] ^ own[codes[gap:]] * _ODD[gap])[same])
    rows, hashes = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])][:len(rows)]
    return rows[new], hashes[new]


def learn(examples: list[np.ndarray], labels: np.ndarray, settings: Ftrl) -> Weights:
    """FTRL-Proximal over texts given by their feature hashes; the bias is feature 0 and has no penalty."""
    # Sorted in place: a task holds the rare features only once beside the examples.
    features = np.concatenate(examples)
    features.sort()
    first = np.flatnonzero(np.r_[True, features[1:] != features[:-1]])
    common = features[first[np.diff(np.r_[first, len(features)]) >= settings.min_texts]]
    del features, first
    examples = [np.r_[0, 1 + np.searchsorted(common, x[_among(common, x)])] for x in examples]
    z, n = np.zeros(len(common) + 1), np.zeros(len(common) + 1)
    l1 = np.full(len(z), settings.l1)
    l1[0] = 0

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(settings.seed)
    for _ in range(settings.epochs):
        for i in order.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / settings.alpha
            z[at] += error - rate * w
            n[at] += error * error
    w = weights(np.arange(len(z)))
    used = np.flatnonzero(w[1:])
    return Weights(common[used], w[1:][used], float(w[0]))


def training_rows(labelled: DataFrame, settings: Ftrl) -> DataFrame:
    """``text`` and ``toxic`` of labelled rows within both bounds, or of all if there are fewer.

    The draw is a hash of id and text, so copies of a text under other ids are drawn one by one.
    """
    rows = labelled.where("toxic is not null").select("doc_id", whole_text().alias("text"), F.col("toxic").cast("int"))
    place = F.pmod(seeded_hash(settings.seed, "doc_id", "text"), F.lit(1_000_000))
    share = min(1.0, settings.max_rows / max(rows.count(), 1))
    # Only the texts drawn are moved and measured.
    drawn = stored(rows.where(place < int(share * 1_000_000)))
    n_chars = drawn.agg(F.sum(F.char_length("text"))).first()[0] or 0
    share *= min(1.0, settings.max_chars / max(n_chars, 1))
    return drawn.where(place < int(share * 1_000_000)).drop("doc_id")


def fit_toxicity(labelled: DataFrame, settings: Ftrl = Ftrl()) -> Weights:
    """Weights learnt from ``text`` and ``toxic`` (0 or 1; rows with a null label are left out) of each ``doc_id``.

    At most about ``max_rows`` rows are used; they are turned into features in parallel and learnt in one task.  Without
    rows of both labels nothing is learnt and every score is 0.
    """
    drawn = training_rows(text_batches(labelled), settings)

    def featurise(texts: pd.Series) -> pd.Series:
        out = []
        for part in text_chunks(texts):
            at, hashes = text_features(part)
            out += np.split(hashes.view(np.int32), np.searchsorted(at, np.arange(1, len(part))))
        return pd.Series(out, dtype=object)

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        # An order of the rows' own, so that a repeated run learns the same weights.
        rows = rows.iloc[np.argsort([xxhash.xxh64_intdigest(x.tobytes()) for x in rows["features"]], kind="stable")]
        labels = rows["toxic"].to_numpy()
        if labels.min() == labels.max():
            return pd.DataFrame({"feature": np.array([], dtype=np.int64), "weight": np.array([], dtype=float)})
        made = learn([x.view(np.uint32) for x in rows["features"]], labels, settings)
        return pd.DataFrame({"feature": np.r_[np.int64(-1), made.features.astype(np.int64)],
                             "weight": np.r_[made.bias, made.values]})

    made = (drawn.select("toxic", F.pandas_udf(featurise, "array<int>")("text").alias("features"), F.lit(0).alias("task"))
            .groupBy("task").applyInPandas(train, "feature long, weight double").collect())
    if not made:
        return Weights(np.array([], dtype=np.uint32), np.array([]), -np.inf)
    # The bias comes first, under a number that no hash has.
    (_, bias), *rest = sorted((r.feature, r.weight) for r in made)
    return Weights(np.array([f for f, _ in rest], dtype=np.uint32), np.array([w for _, w in rest]), bias)


def toxicity_scores(docs: DataFrame, model: Weights) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of their whole ``text``.

    Null and empty texts have the score of the bias alone.  Columns of the two
    names are replaced.
    """
    def score(texts: pd.Series) -> pd.Series:
        sums = []
        for part in text_chunks(texts):
            at, hashes = text_features(part, model.features)
            values = model.values[np.searchsorted(model.features, hashes)] if len(hashes) else np.array([])
            sums.append(np.bincount(at, weights=values, minlength=len(part)) + model.bias)
        with np.errstate(over="ignore"):
            return pd.Series(1 / (1 + np.exp(-np.concatenate(sums or [np.array([])]))))

    return (text_batches(docs).withColumn("score", F.pandas_udf(score, "double")("text"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
