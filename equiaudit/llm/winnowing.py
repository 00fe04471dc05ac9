"""Document fingerprints by winnowing: few hashes of a text that any shared passage keeps.

Every run of ``GRAM`` characters is hashed with a rolling polynomial.  Of each
window of ``WINDOW`` hashes the smallest is chosen, the rightmost where several
are equal.  Two texts that share ``GRAM + WINDOW - 1`` characters in a row
therefore share a chosen hash, and its position says where.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import text_batches

GRAM = 16
WINDOW = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def gram_hashes(text: str, gram: int = GRAM) -> np.ndarray:
    """32-bit hashes of all runs of ``gram`` characters; a shorter text is one run.

    Differences of running sums give each run's polynomial at the same cost for
    any length; arithmetic is modulo 2**64.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    gram = min(gram, len(chars))
    sums = np.r_[np.uint64(0), np.cumsum(chars * _powers(_BASE, len(chars)), dtype=np.uint64)]
    runs = (sums[gram:] - sums[:-gram]) * _powers(_INVERSE, len(chars) - gram + 1)
    runs = (runs ^ (runs >> np.uint64(31))) * _MIX
    return (runs >> np.uint64(32)).astype(np.uint32)


def chosen_positions(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Positions of the rightmost smallest hash of every window; a shorter list is one window.

    Minima of windows twice as long come from two shorter ones, as (hash, distance from the end).
    """
    window = min(window, len(hashes))
    least = hashes.astype(np.uint64) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)[::-1]
    size = 1
    while size < window:
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return len(hashes) - 1 - np.unique(least & np.uint64(0xFFFFFFFF))[::-1].astype(np.int64)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen hashes of a text and their positions, in order; none for an empty text."""
    if not text:
        return np.array([], dtype=np.uint32), np.array([], dtype=np.int64)
    hashes = gram_hashes(text, gram)
    at = chosen_positions(hashes, window)
    return hashes[at], at


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the distinct hashes of either text that both have; 1 for two empty texts."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def as_text(hashes: np.ndarray) -> str:
    """Chosen hashes as eight hex digits each, in the order of the text."""
    return hashes.astype(">u4").tobytes().hex(" ", 4)


def fingerprints(docs: DataFrame, others: tuple[str, ...] = (), gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with the ``fingerprint`` of their ``text`` and the ``positions`` of its hashes.

    ``others`` names further text columns: each adds its own fingerprint,
    ``<name>_fingerprint``, and its likeness to that of ``text``, ``near_<name>``.
    Null and empty texts have an empty fingerprint.  Columns of the added names
    are replaced.
    """
    def compare(*columns: pd.Series) -> pd.DataFrame:
        rows = []
        for texts in zip(*columns):
            (own, at), *rest = (winnow(t or "", gram, window) for t in texts)
            rows.append([as_text(own), at.tolist(), *(x for h, _ in rest for x in (as_text(h), likeness(own, h)))])
        return pd.DataFrame(rows, columns=names)

    names = ["fingerprint", "positions", *(n for o in others for n in (f"{o}_fingerprint", f"near_{o}"))]
    kinds = ["string", "array<int>", *["string", "double"] * len(others)]
    made = F.pandas_udf(compare, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))("text", *others)
    return (text_batches(docs).withColumn("made fingerprints", made)
            .withColumns({n: F.col(f"`made fingerprints`.`{n}`") for n in names}).drop("made fingerprints"))
