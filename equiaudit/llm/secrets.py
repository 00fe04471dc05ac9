"""Secret scan: known key shapes, and strings that look random.

Random-looking strings are found by the Shannon entropy of a window that slides
over each candidate.  Its sum of ``n * log2(n)`` over character counts changes
with the character that enters and the one that leaves, so a step costs the
same whatever the window has seen.  Everything is a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiaudit.llm.common import whole_text

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
#: A run of 24 or more; shorter runs are no matches, which finds the same spans as matching every run.
HEX = "[0-9a-f]{24,}"
#: Strings worth measuring: every run of 24 or more characters of key alphabets.
CANDIDATE = "[A-Za-z0-9+/_=-]{24,}"

WINDOW = 24
#: Below the score of any window.
SCORELESS = -99.0
#: Bits per character that a window must reach, by the characters it consists of; the first pattern found counts.
#: A random window of 24 reaches about 3.3 over 16 digits and 4.2 over 62 letters and digits.  Without a digit, words
#: in a path or a name come close to that, but seldom have capitals both side by side and right after a small letter.
ENTROPY_LIMITS = (("^[0-9]+$", 99.0), ("^[0-9a-fA-F-]+$", 3.0), ("^(?=.*[a-z][A-Z])(?=.*[A-Z]{2})", 3.9),
                  ("^[^0-9]+$", 4.3), ("[A-Z].*[a-z]|[a-z].*[A-Z]", 3.9), ("", 3.8))
#: Parts of candidates that are known to be harmless: identifiers, dates in paths, placeholders and alphabets in order.
#: What stands before and after them is measured by itself.
ALLOWED = (r"(?i)(?<![0-9a-z])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])",
           r"(^|/)(19|20)\d\d/[01]\d/([0-3]\d/)?",
           r"(?i)example|sample|placeholder|dummy|changeme|x{6,}|0123456789|abcdefghij")


def _spans(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """Spans of a pattern's matches that ``keep`` accepts, as (start, rank, end, kind) in code points.

    The pieces between the matches have the lengths that place them.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    span = "struct<start:int,rank:int,end:int,kind:string>"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["before"])
        end = start + F.coalesce(F.char_length(pair["match"]), F.lit(0))
        one = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = pair["match"].isNotNull() & keep(pair["match"])
        return F.struct(end.alias("at"), F.when(kept, F.concat(state["found"], F.array(one)))
                        .otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(pairs, empty, step, lambda s: s["found"])) \
        .otherwise(F.array().cast(f"array<{span}>"))


def _peak(candidate: Column, window: int, score) -> Column:
    """Highest ``score(bits, characters)`` of any full window of the candidate."""
    weights = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)))
    added = lambda n: F.get(weights, n + 1) - F.get(weights, n)

    def of(chars: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            inside = F.slice(chars, F.greatest(at - window + 2, F.lit(1)), F.least(at, F.lit(window - 1)))
            count = lambda char: F.size(F.filter(inside, lambda c: c == char))
            left = F.when(at >= window, added(count(F.get(chars, at - window)))).otherwise(0.0)
            return state["total"] - left + added(count(F.get(chars, at)))

        def scored(state: Column, at: Column) -> Column:
            # An array of one binds the sum, which is then not computed again for each use.
            return F.get(F.transform(F.array(step(state, at)), lambda total: F.struct(
                total.alias("total"), F.greatest(state["peak"], F.when(at >= window - 1, score(
                    math.log2(window) - total / window, F.slice(chars, F.greatest(at - window + 2, F.lit(1)), window)))
                    .otherwise(state["peak"])).alias("peak"))), F.lit(0))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(SCORELESS).alias("peak"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, scored, lambda s: s["peak"])

    # Likewise the characters: split once, not in every step.
    return F.get(F.transform(F.array(F.split(candidate, "")), of), F.lit(0))


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any window of the candidate."""
    return F.greatest(_peak(candidate, window, lambda bits, _: bits), F.lit(0.0))


def _above_limit(bits: Column, chars: Column) -> Column:
    """Bits above the limit for a window of such characters."""
    text = F.array_join(chars, "")
    limit = F.lit(ENTROPY_LIMITS[-1][1])
    for pattern, least in reversed(ENTROPY_LIMITS[:-1]):
        limit = F.when(text.rlike(pattern), least).otherwise(limit)
    return F.when(bits >= min(least for _, least in ENTROPY_LIMITS), bits - limit).otherwise(SCORELESS)


def _looks_random(candidate: Column, allowed: tuple[str, ...]) -> Column:
    """Whether a window outside the harmless parts reaches its limit."""
    parts = F.split(candidate, "|".join(f"(?:{p})" for p in allowed), -1) if allowed else F.array(candidate)
    return F.exists(parts, lambda part: F.when(F.char_length(part) >= WINDOW, _peak(part, WINDOW, _above_limit) >= 0)
                    .otherwise(False))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id`` and the spans of every document's secrets, in code points, ends exclusive.

    ``base`` has the known shapes (assign, access, hex), ``spans`` these and the
    random-looking strings outside them; both ordered by start, then kind.
    Spans of different known shapes may overlap.  A null or empty text has none;
    repeated rows each give their row.
    """
    text = whole_text()
    base = F.array_sort(F.concat(
        _spans(text, ASSIGN, "assign", 0, lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= 6),
        _spans(text, ACCESS, "access", 1, lambda m: F.char_length(m) >= 20),
        _spans(text, HEX, "hex", 2, lambda m: F.lit(True))))
    random = _spans(text, CANDIDATE, "entropy", 3, lambda m: _looks_random(m, allowed))
    outside = F.filter("random", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    return (docs.select("doc_id", base.alias("base"), random.alias("random"))
            .select("doc_id", "base", F.array_sort(F.concat("base", outside)).alias("spans")))


def secret_report(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Counts per kind, the digest of the known shapes' spans and the list of all spans per document."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return secret_spans(docs, allowed).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
