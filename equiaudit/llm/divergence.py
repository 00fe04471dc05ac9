"""Quality rules: how far a document's histograms lie from those of real text.

Two histograms describe a document: shares of character classes, and shares of
the most common words of the known languages.  The references are the same
histograms summed over the typical documents of a language: those that pass
the plain counting rules and lie near its median.  A document whose Jensen-Shannon distance from every
language's reference is too large is not running text.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import stored, text_batches, words_of

#: Common function words by language code.
COMMON_WORDS = {
    "en": "the of and to in is it that was for on are as with be by at this from or an have not you he his but they".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o es".split(),
}
VOCABULARY = sorted({w for words in COMMON_WORDS.values() for w in words})
_SLOT = {w.encode(): i for i, w in enumerate(VOCABULARY)}

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
_SPACE = b" \t\n\r\x0b\x0c"
_SENTENCE_MARKS = b".,;:!?'\"()-"

PROFILE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "char_classes array<long>, common_words array<long>")


def _character_classes() -> np.ndarray:
    """Class of each UTF-8 byte: lower case, capital, digit, blank, sentence mark, symbol, or
    the first byte of a longer character; -1 for the bytes that continue one."""
    kinds = np.full(256, 5)
    kinds[0x80:0xC0], kinds[0xC0:] = -1, 6
    for kind, members in enumerate((bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789",
                                    _SPACE, _SENTENCE_MARKS)):
        kinds[list(members)] = kind
    return kinds


_CLASS = _character_classes()
_N_CLASSES = 7
_PUNCTUATION_TO_BLANK = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def repeated_window_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words lying in a window of ``size`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, total = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + size - max(covered, start)
            covered = start + size
    return total


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def describe(text: str | None) -> tuple:
    """The counts and histograms of one text, in the order of ``PROFILE``."""
    words = words_of(text)
    raw = (text or "").encode("utf-8", "surrogatepass")
    by_byte = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    classes = np.bincount(_CLASS[_CLASS >= 0], weights=by_byte[_CLASS >= 0], minlength=_N_CLASSES).astype(int)
    common = [0] * (len(VOCABULARY) + 1)
    plain = raw.translate(_PUNCTUATION_TO_BLANK).lower().split()
    for word, n in Counter(plain).items():
        common[_SLOT.get(word, -1)] += n
    return (len(words), int(classes.sum() - by_byte[list(_SPACE)].sum()), int(by_byte[list(SYMBOLS)].sum()),
            repeated_lines(raw), repeated_window_words(words), classes.tolist(), common)


def js_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, so 0 to 1) of each row of shares from one reference."""
    middle = (shares + reference) / 2

    def relative_entropy(p):
        ratio = np.divide(p, middle, out=np.ones_like(middle), where=(p > 0) & (middle > 0))
        return (p * np.log2(ratio)).sum(axis=1)

    half = (relative_entropy(shares) + relative_entropy(np.broadcast_to(reference, shares.shape))) / 2
    return np.sqrt(np.maximum(half, 0))


def _shares(counts: pd.Series) -> np.ndarray:
    table = np.array(counts.tolist(), dtype=float)
    return table / np.maximum(table.sum(axis=1, keepdims=True), 1)


def language_references(profiles: DataFrame, robust: bool = False) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Shares of character classes and common words per known language.

    Sums over every document that passes the counting rules; with ``robust``,
    character classes have their median share instead, which noise in fewer than
    half of the documents hardly moves.  One row per language of
    ``COMMON_WORDS`` reaches the driver.
    """
    n_chars = F.aggregate("char_classes", F.lit(0).cast("long"), lambda a, b: a + b)
    median = F.array(*(F.percentile_approx(F.col("char_classes")[i] / n_chars, 0.5) for i in range(_N_CLASSES)))
    total = lambda column, size: F.array(*(F.sum(F.col(column)[i]) for i in range(size)))
    rows = (profiles.where(F.col("lang").isin(list(COMMON_WORDS)) & ~F.col("base_failed"))
            .groupBy("lang").agg((median if robust else total("char_classes", _N_CLASSES)).alias("chars"),
                                 total("common_words", len(VOCABULARY) + 1).alias("words")).collect())
    return {r.lang: tuple(np.array(x, dtype=float) / (sum(x) or 1) for x in (r.chars, r.words)) for r in rows}


def _measured(profiles: DataFrame, references: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The profiles with both distances from the nearest reference; 0 without any reference."""
    def nearest(char_classes: pd.Series, common_words: pd.Series) -> pd.DataFrame:
        chars, words = _shares(char_classes), _shares(common_words)
        each = [(js_distance(chars, c), js_distance(words, w)) for c, w in references.values()]
        return pd.DataFrame({"chars": np.min([c for c, _ in each], axis=0),
                             "words": np.min([w for _, w in each], axis=0)})

    if not references:
        return profiles.withColumn("distance", F.struct(F.lit(0.0).alias("chars"), F.lit(0.0).alias("words")))
    distance = F.pandas_udf(nearest, "chars double, words double")
    return profiles.withColumn("distance", distance("char_classes", "common_words"))


def quality_verdicts(docs: DataFrame, max_char_distance: float = 0.18, max_word_distance: float = 0.45,
                     min_chars: int = 200, min_words: int = 50) -> DataFrame:
    """One row per document with its counts, distances and whether it is kept.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``.  The distances are those
    from the nearest language.  Texts shorter than ``min_chars`` word
    characters or ``min_words`` words give histograms too coarse to judge, so
    that test is passed over for them.  A null text counts as empty and fails
    the counting rules; without any reference (an empty table, no known
    language) only the counting rules decide.  ``lang`` feeds the references
    alone, so a wrong or null label does not change a document's verdict.
    """
    profile = F.pandas_udf(lambda texts: pd.DataFrame(
        [describe(t) for t in texts], columns=[c.split()[0] for c in PROFILE.split(", ")]), PROFILE)
    profiles = stored(
        text_batches(docs).select("doc_id", "lang", profile("text").alias("p")).select("doc_id", "lang", "p.*")
        .withColumn("base_failed", (F.col("n_words") < 10)
                    | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    measured = _measured(profiles, language_references(profiles, robust=True))
    mean = measured.where("not base_failed").agg(F.avg("distance.chars")).first()[0] or 0.0
    measured = _measured(profiles, language_references(measured.where(F.col("distance.chars") <= mean)))
    strange = (((F.col("word_chars") >= min_chars) & (F.col("char_distance") > max_char_distance))
               | ((F.col("n_words") >= min_words) & (F.col("word_distance") > max_word_distance)))
    return (measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.col("distance.chars").alias("char_distance"), F.col("distance.words").alias("word_distance"))
            .withColumn("kept", ~F.col("base_failed") & ~strange))
