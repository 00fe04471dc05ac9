"""Parsing uploaded text files that arrive as a table of lines.

Each line is a row ``(file_name, line_no, text)``.  Parsing is a projection
with built-in string functions (split, trim, regular expressions, casts), so
every line is parsed where it is stored and no Python runs per row.  Lines
that do not fit (wrong field count, a bad number) go to a quarantine table
with a reason instead of being dropped silently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The census survey fields in file order, with their types.
CENSUS_FIELDS = (
    ("age", "int"), ("workclass", "string"), ("fnlwgt", "int"), ("education", "string"),
    ("education_num", "int"), ("marital_status", "string"), ("occupation", "string"),
    ("relationship", "string"), ("race", "string"), ("sex", "string"), ("capital_gain", "int"),
    ("capital_loss", "int"), ("hours_per_week", "int"), ("native_country", "string"),
    ("income", "string"),
)
# The credit bureau fields in file order, with their types.
CREDIT_FIELDS = (
    ("checking_account", "string"), ("duration", "int"), ("credit_history", "string"),
    ("purpose", "string"), ("credit_amount", "int"), ("savings", "string"),
    ("employment", "string"), ("installment_rate", "int"), ("personal_status", "string"),
    ("other_debtors", "string"), ("residence_since", "int"), ("property", "string"),
    ("age", "int"), ("other_plans", "string"), ("housing", "string"),
    ("existing_credits", "int"), ("job", "string"), ("liable_people", "int"),
    ("telephone", "string"), ("foreign_worker", "string"), ("credit_risk", "int"),
)
# Text that stands for a missing value in screening uploads (compared after trimming).
SCREENING_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>", "#NA", "#N/A",
)
# The same for CSV files in general, which may also come from spreadsheets.
CSV_NULL_TOKENS = (*SCREENING_NULL_TOKENS, "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")
# Census files mark an unknown value with this token.
UNKNOWN_TOKEN = "?"

INTEGER_PATTERN = r"^-?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Stands for a separating comma while a CSV line is split; no text file holds this control character.
FIELD_MARK = "\x1f"


@dataclass
class Parsed:
    """Rows parsed from lines, and the lines set aside with a reason."""
    rows: DataFrame
    quarantine: DataFrame


def lines_of(lines: DataFrame, prefix: str) -> DataFrame:
    """Lines of files whose name starts with ``prefix``, blank lines skipped."""
    return lines.filter(F.col("file_name").startswith(prefix) & (F.trim(F.col("text")) != ""))


def _typed_fields(fields: Column, spec: Sequence[tuple[str, str]], value) -> tuple[list[Column], Column]:
    """Typed columns from an array of raw fields, and the first bad-integer reason."""
    cols, reasons = [], []
    for i, (name, kind) in enumerate(spec):
        v = value(F.element_at(fields, i + 1))
        if kind == "int":
            ok = v.isNull() | (v.rlike(INTEGER_PATTERN) & v.try_cast("int").isNotNull())
            reasons.append(F.when(~ok, F.lit(f"bad integer in {name}")))
            cols.append(F.when(ok, v.try_cast("int")).alias(name))
        else:
            cols.append(v.alias(name))
    return cols, F.coalesce(*reasons) if reasons else F.lit(None).cast("string")


def _split_and_check(lines: DataFrame, sep_pattern: str, spec: Sequence[tuple[str, str]], value) -> Parsed:
    fields = F.split(F.col("text"), sep_pattern, -1)
    cols, bad_int = _typed_fields(F.col("_f"), spec, value)
    staged = lines.select("file_name", "line_no", "text", fields.alias("_f"))
    count_reason = F.when(F.size("_f") != len(spec),
                          F.concat(F.lit("expected %d fields, found " % len(spec)), F.size("_f").cast("string")))
    checked = staged.select("file_name", "line_no", "text", *cols,
                            F.coalesce(count_reason, bad_int).alias("_reason"))
    rows = checked.filter(F.col("_reason").isNull()).drop("text", "_reason")
    quarantine = checked.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "text", F.col("_reason").alias("reason"))
    return Parsed(rows, quarantine)


def parse_census_lines(lines: DataFrame, prefix: str = "census/", trim_both: bool = True) -> Parsed:
    """Headerless census lines: 15 comma-separated fields.

    With ``trim_both`` blanks around a field are removed and an empty field
    is null; otherwise only leading blanks are skipped.  '?' is null.
    """
    def value(f: Column) -> Column:
        t = F.trim(f) if trim_both else F.ltrim(f)
        null = (t == UNKNOWN_TOKEN) | (t == "") if trim_both else (t == UNKNOWN_TOKEN)
        return F.when(null, F.lit(None).cast("string")).otherwise(t)
    return _split_and_check(lines_of(lines, prefix), ",", CENSUS_FIELDS, value)


def parse_credit_lines(lines: DataFrame, prefix: str = "credit/") -> Parsed:
    """Headerless credit lines: 21 fields separated by single spaces; integers never null."""
    return _split_and_check(lines_of(lines, prefix), " ", CREDIT_FIELDS, lambda f: f)


def csv_fields(text: Column, null_tokens: Sequence[str] = SCREENING_NULL_TOKENS, trim: bool = True) -> Column:
    """Fields of a CSV line: split at commas outside double quotes, enclosing quotes removed.

    A field that is a null token after trimming is null; others are trimmed
    only with ``trim``.  The line is cut at its quotes and the commas of every
    other piece are marked, so the time grows with its length alone.
    """
    pieces = F.transform(F.split(text, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_MARK))).otherwise(piece))

    def clean(field: Column) -> Column:
        t = F.trim(field)
        quoted = (F.char_length(t) > 1) & t.startswith('"') & t.endswith('"')
        inner = F.when(quoted, F.substring(t, F.lit(2), F.char_length(t) - 2)).otherwise(field)
        return F.when(~F.trim(inner).isin(*null_tokens), F.trim(inner) if trim else inner)

    return F.transform(F.split(F.array_join(pieces, '"'), FIELD_MARK, -1), clean)


#: Columns that tell where a line comes from; a header cannot name its own columns so.
LINE_COLUMNS = ("file_name", "line_no")


def column_names(header: Column) -> Column:
    """Distinct names from the fields of a header line, whatever it holds.

    An unnamed column is called after its place (``Unnamed: 2``, from 0), and a
    name that is taken, in upper or lower case, gets the next free number (``age.1``).
    """
    def add(names: Column, field: Column) -> Column:
        name = F.coalesce(field, F.concat(F.lit("Unnamed: "), F.size(names) - len(LINE_COLUMNS)))
        ways = F.concat(F.array(name), F.transform(
            F.sequence(F.lit(1), F.size(names)), lambda n: F.concat(name, F.lit("."), n)))
        taken = F.transform(names, F.lower)
        return F.concat(names, F.slice(F.filter(ways, lambda w: ~F.array_contains(taken, F.lower(w))), 1, 1))

    start = F.array(*map(F.lit, LINE_COLUMNS))
    return F.aggregate(header, start, add, lambda names: F.slice(names, len(LINE_COLUMNS) + 1, F.size(names)))


def field_of(name: str) -> Column:
    """The value of the named column in a line with ``names`` and ``values``; null if its file has no such column."""
    place = F.array_position(F.transform("names", F.lower), name.lower())
    return F.get("values", place.cast("int") - 1)


def headed_csv_lines(lines: DataFrame, prefix: str, null_tokens: Sequence[str] = SCREENING_NULL_TOKENS,
                     trim: bool = True) -> tuple[DataFrame, DataFrame]:
    """Data lines of CSV files with a header line, each with its file's field names.

    Returns (data, headers): data has file_name, line_no, text, names (array)
    and values (array); headers has one row per file.  Lines empty after
    trimming or equal to the header are skipped.
    """
    files = lines.filter(F.col("file_name").startswith(prefix))
    headers = files.filter(F.col("line_no") == 1).select(
        "file_name", F.col("text").alias("_header"),
        column_names(csv_fields(F.col("text"))).alias("names"))
    data = files.filter((F.col("line_no") > 1) & (F.trim(F.col("text")) != "")).join(
        headers, "file_name").filter(F.trim(F.col("text")) != F.trim(F.col("_header")))
    data = data.select(
        "file_name", "line_no", "text", "names",
        csv_fields(F.col("text"), null_tokens, trim).alias("values"))
    return data, headers.drop("_header")


SCREENING_INT_FIELDS = ("age", "priors_count", "decile_score", "is_recid")


def parse_screening_csv(lines: DataFrame, prefix: str = "screenings/") -> Parsed:
    """Screening CSV uploads with a header: typed screening rows and quarantine.

    Fields are matched to names through each file's header.  id is BIGINT;
    age, priors_count, decile_score and is_recid are INT;
    days_b_screening_arrest is DOUBLE; the rest stay text.
    """
    data, _ = headed_csv_lines(lines, prefix)
    staged = data.select("file_name", "line_no", "text", "names", "values")

    def field(name: str) -> Column:
        return F.when(F.size("names") == F.size("values"), field_of(name))

    reasons = [F.when(F.size("names") != F.size("values"), F.concat(
        F.lit("expected "), F.size("names").cast("string"), F.lit(" fields, found "),
        F.size("values").cast("string")))]
    ints = {"id": "bigint", **{c: "int" for c in SCREENING_INT_FIELDS}}
    typed = {}
    for name, width in ints.items():
        v = field(name)
        ok = v.isNull() | (v.rlike(INTEGER_PATTERN) & v.try_cast(width).isNotNull())
        reasons.append(F.when(~ok, F.lit(f"bad integer in {name}")))
        typed[name] = v.try_cast(width)
    days = field("days_b_screening_arrest")
    ok = days.isNull() | days.rlike(NUMBER_PATTERN)
    reasons.append(F.when(~ok, F.lit("bad number in days_b_screening_arrest")))
    typed["days_b_screening_arrest"] = days.try_cast("double")
    for name in ("c_charge_degree", "race", "sex", "score_text"):
        typed[name] = field(name)
    checked = staged.select(
        "file_name", "line_no", "text",
        typed["id"].alias("screening_id"), typed["age"].alias("age"),
        typed["c_charge_degree"].alias("c_charge_degree"), typed["race"].alias("race"),
        typed["sex"].alias("sex"), typed["priors_count"].alias("priors_count"),
        typed["days_b_screening_arrest"].alias("days_b_screening_arrest"),
        typed["decile_score"].alias("decile_score"), typed["is_recid"].alias("is_recid"),
        typed["score_text"].alias("score_text"),
        F.coalesce(*reasons).alias("_reason"))
    rows = checked.filter(F.col("_reason").isNull()).drop("text", "_reason")
    quarantine = checked.filter(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "text", F.col("_reason").alias("reason"))
    return Parsed(rows, quarantine)
