"""DuckDB SQL stating what the headerless upload loads return."""

from __future__ import annotations

from equiaudit.sources.raw_text import CENSUS_FIELDS, CREDIT_FIELDS


def _parsed_lines(prefix: str, sep: str, fields, value: str) -> str:
    """CTEs ``parsed`` (typed, good lines only) for lines starting with ``prefix``.

    ``value`` turns the raw field ``{f}`` into its text value.
    """
    raw = ",\n         ".join(
        value.format(f=f"f[{i + 1}]") + f" AS {name}" for i, (name, _) in enumerate(fields))
    ints = [name for name, kind in fields if kind == "int"]
    checks = " AND ".join(
        f"({n} IS NULL OR (regexp_full_match({n}, '-?[0-9]+') AND TRY_CAST({n} AS INTEGER) IS NOT NULL))"
        for n in ints)
    typed = ", ".join(f"TRY_CAST({n} AS INTEGER) AS {n}" if k == "int" else n for n, k in fields)
    return f"""
split_lines AS (
  SELECT file_name, line_no, string_split(text, '{sep}') AS f FROM raw_lines
  WHERE starts_with(file_name, '{prefix}') AND trim(text) <> ''),
text_fields AS (
  SELECT file_name, line_no, len(f) AS nf,
         {raw}
  FROM split_lines),
parsed AS (
  SELECT file_name, line_no, {typed} FROM text_fields WHERE nf = {len(fields)} AND {checks})
"""


_CENSUS_TRIMMED = _parsed_lines("census/", ",", CENSUS_FIELDS,
                                "CASE WHEN trim({f}) IN ('?', '') THEN NULL ELSE trim({f}) END")
_CENSUS_LEADING = _parsed_lines("census/", ",", CENSUS_FIELDS,
                                "CASE WHEN ltrim({f}) = '?' THEN NULL ELSE ltrim({f}) END")
_CREDIT = _parsed_lines("credit/", " ", CREDIT_FIELDS, "{f}")

CENSUS_LINES_TO_INCOME = "WITH " + _CENSUS_TRIMMED + r"""
SELECT file_name, line_no, age, education_num, occupation, relationship, race, sex, capital_gain,
       capital_loss, hours_per_week, native_country,
       CAST(CASE WHEN regexp_replace(income, '\.$', '') = '>50K' THEN 1 ELSE 0 END AS INTEGER) AS income
FROM parsed
WHERE age IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL AND education IS NOT NULL
  AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL
  AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL AND capital_gain IS NOT NULL
  AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL AND native_country IS NOT NULL
  AND income IS NOT NULL
"""

CENSUS_DELIMITED = "WITH " + _CENSUS_LEADING + "SELECT * FROM parsed"

CREDIT_LINES_TO_CREDIT = "WITH " + _CREDIT + """
SELECT file_name, line_no, duration, credit_amount, installment_rate, residence_since, age,
       CASE WHEN age >= 25 THEN 'old' ELSE 'young' END AS age_group,
       CASE WHEN personal_status IN ('A91', 'A93', 'A94') THEN 'Male' ELSE 'Female' END AS sex,
       existing_credits, CAST(CASE WHEN credit_risk = 2 THEN 1 ELSE 0 END AS INTEGER) AS credit_risk
FROM parsed
"""
