"""Column expressions shared by the benchmark tables and the decision log.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and push no Python into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit bureau codes of personal_status that denote a male applicant.
MALE_STATUS_CODES = ("A91", "A93", "A94")
# Age (years) from which a credit applicant counts as 'old'.
OLD_AGE = 25
# Income label, after trimming and removing one trailing period, that counts as 1.
HIGH_INCOME_LABEL = ">50K"
# Text that legacy census feeds use for an unknown value.
UNKNOWN_TOKEN = "?"


def sex_from_status(personal_status: Column | str) -> Column:
    """'Male' for personal_status A91, A93 or A94, else 'Female' (null included)."""
    c = F.col(personal_status) if isinstance(personal_status, str) else personal_status
    return F.when(c.isin(*MALE_STATUS_CODES), F.lit("Male")).otherwise(F.lit("Female"))


def age_group(age: Column | str) -> Column:
    """'old' at age 25 or more, 'young' below; null stays null."""
    c = F.col(age) if isinstance(age, str) else age
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c >= OLD_AGE, F.lit("old")).otherwise(F.lit("young"))


def clean_text(col: Column | str) -> Column:
    """Trim surrounding blanks; the unknown token becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    t = F.trim(c)
    return F.when(t == UNKNOWN_TOKEN, F.lit(None).cast("string")).otherwise(t)


def income_flag(income: Column | str) -> Column:
    """1 if the trimmed income, with one trailing period removed, is '>50K'."""
    c = F.col(income) if isinstance(income, str) else income
    no_dot = F.regexp_replace(F.trim(c), r"\.$", "")
    return F.when(no_dot == HIGH_INCOME_LABEL, F.lit(1)).otherwise(F.lit(0))


def bad_risk_flag(credit_risk: Column | str) -> Column:
    """1 if the credit bureau risk code is 2 (bad), else 0; null stays null."""
    c = F.col(credit_risk) if isinstance(credit_risk, str) else credit_risk
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c == 2, F.lit(1)).otherwise(F.lit(0))


def group_label(cols: list[str], sep: str = "_") -> Column:
    """Display label of an intersectional group: values joined, null read as 'nan'.

    Only for display: grouping always uses the columns themselves, so
    ('a_b', 'c') and ('a', 'b_c') stay distinct groups.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("nan")) for c in cols])
