"""DuckDB SQL stating what the profiling and preparation jobs return."""

from __future__ import annotations

from equiaudit.plans.preparation import CREDIT_CODE_COLUMNS

_SCREENING_NUMERIC = ("age", "priors_count", "days_b_screening_arrest", "decile_score", "is_recid")
_SCREENING_TEXT = ("c_charge_degree", "race", "sex", "score_text")


def _mode(col: str) -> str:
    return (f"(SELECT COALESCE(FIRST(v ORDER BY n DESC, v ASC), 'NAN') FROM "
            f"(SELECT {col} AS v, COUNT(*) AS n FROM screenings WHERE {col} IS NOT NULL GROUP BY {col}))")


_IMPUTED_CTE = """
fills AS (
  SELECT """ + ",\n         ".join(
    [f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS {c}" for c in _SCREENING_NUMERIC]
    + [f"{_mode(c)} AS {c}" for c in _SCREENING_TEXT]) + """
  FROM screenings),
imputed AS (
  SELECT s.screening_id,
         COALESCE(CAST(s.age AS DOUBLE), f.age) AS age,
         COALESCE(s.c_charge_degree, f.c_charge_degree) AS c_charge_degree,
         COALESCE(s.race, f.race) AS race, COALESCE(s.sex, f.sex) AS sex,
         COALESCE(CAST(s.priors_count AS DOUBLE), f.priors_count) AS priors_count,
         COALESCE(s.days_b_screening_arrest, f.days_b_screening_arrest) AS days_b_screening_arrest,
         COALESCE(CAST(s.decile_score AS DOUBLE), f.decile_score) AS decile_score,
         COALESCE(CAST(s.is_recid AS DOUBLE), f.is_recid) AS is_recid,
         COALESCE(s.score_text, f.score_text) AS score_text
  FROM screenings s CROSS JOIN fills f)
"""

IMPUTED_SCREENINGS = "WITH " + _IMPUTED_CTE + "SELECT * FROM imputed"

LABEL_ENCODED_SCREENINGS = "WITH " + _IMPUTED_CTE + """
SELECT screening_id, """ + ", ".join(
    f"CAST(DENSE_RANK() OVER (ORDER BY {c}) - 1 AS INTEGER) AS {c}" for c in _SCREENING_TEXT) + """
FROM imputed
"""

_SCALED = ("age", "priors_count", "days_b_screening_arrest", "decile_score")

STANDARDIZED_SCREENINGS = """
WITH st AS (
  SELECT """ + ", ".join(
    f"AVG(CAST({c} AS DOUBLE)) AS m_{c}, STDDEV_POP(CAST({c} AS DOUBLE)) AS s_{c}" for c in _SCALED) + """
  FROM screenings WHERE screened_at < TIMESTAMP '2024-07-01 00:00:00')
SELECT screening_id, """ + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 "
    f"ELSE (CAST({c} AS DOUBLE) - m_{c}) / s_{c} END AS {c}" for c in _SCALED) + """
FROM screenings CROSS JOIN st
"""

ENCODED_SCORE_TEXT = """
SELECT screening_id, CASE WHEN score_text = 'High' THEN 1 ELSE 0 END AS is_high,
       CASE WHEN score_text IS NULL THEN NULL
            ELSE CAST(DENSE_RANK() OVER (ORDER BY score_text) - 1 AS INTEGER) END AS score_code
FROM screenings
"""


def _binarized(col: str, numeric: bool) -> str:
    text = f"COALESCE(CAST({col} AS VARCHAR), 'nan')"
    zero_one = (f"(SELECT BOOL_AND({col} IS NULL OR {col} IN (0, 1)) FROM screenings)" if numeric else "FALSE")
    rule = (f"(SELECT COUNT(*) AS k, MAX(t) AS top, FIRST(t ORDER BY n DESC, t ASC) AS mode "
            f"FROM (SELECT {text} AS t, COUNT(*) AS n FROM screenings GROUP BY 1))")
    return f"""CASE WHEN {zero_one} THEN COALESCE(CAST({col} AS INTEGER), 0)
            WHEN (SELECT k FROM {rule}) = 2 THEN CASE WHEN {text} = (SELECT top FROM {rule}) THEN 1 ELSE 0 END
            ELSE CASE WHEN {text} = (SELECT mode FROM {rule}) THEN 1 ELSE 0 END END AS {col}"""


BINARIZED_SCREENINGS = ("SELECT screening_id,\n       " + ",\n       ".join(
    [_binarized("sex", False), _binarized("c_charge_degree", False), _binarized("is_recid", True)])
    + "\nFROM screenings")


def _first_seen(col: str) -> str:
    return f"""codes_{col} AS (
  SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY applied_at, app_id) - 1 AS INTEGER) AS code FROM (
    SELECT COALESCE({col}, 'nan') AS v, applied_at, app_id,
           ROW_NUMBER() OVER (PARTITION BY COALESCE({col}, 'nan') ORDER BY applied_at, app_id) AS r
    FROM credit_applications WHERE applied_at < TIMESTAMP '2024-07-01 00:00:00') WHERE r = 1)"""


CREDIT_FEATURE_MAPS = ("WITH " + ",\n".join(_first_seen(c) for c in CREDIT_CODE_COLUMNS) + """
SELECT a.app_id, """ + ", ".join(
    f"COALESCE((SELECT code FROM codes_{c} WHERE v = COALESCE(a.{c}, 'nan')), -1) AS {c}"
    for c in CREDIT_CODE_COLUMNS) + """
FROM credit_applications a
""")

# Spark type names of the stored census columns, in table order.
_CENSUS_TYPES = (
    ("record_id", "BIGINT"), ("survey_year", "INT"), ("age", "INT"), ("workclass", "STRING"),
    ("fnlwgt", "INT"), ("education", "STRING"), ("education_num", "INT"),
    ("marital_status", "STRING"), ("occupation", "STRING"), ("relationship", "STRING"),
    ("race", "STRING"), ("sex", "STRING"), ("capital_gain", "INT"), ("capital_loss", "INT"),
    ("hours_per_week", "INT"), ("native_country", "STRING"), ("income", "STRING"),
)

CENSUS_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, COUNT(*) AS n_rows, "
    f"COUNT(*) - COUNT({c}) AS n_nulls, COUNT(DISTINCT {c}) AS n_distinct FROM census_records"
    for i, (c, t) in enumerate(_CENSUS_TYPES))

_CREDIT_COLUMNS = (
    ("app_id", False), ("applied_at", False), ("branch_id", True), ("checking_account", True),
    ("duration", False), ("credit_history", True), ("purpose", True), ("credit_amount", False),
    ("savings", True), ("employment", True), ("installment_rate", False), ("personal_status", True),
    ("other_debtors", True), ("residence_since", False), ("property", True), ("age", False),
    ("other_plans", True), ("housing", True), ("existing_credits", False), ("job", True),
    ("liable_people", False), ("telephone", True), ("foreign_worker", True), ("credit_risk", False),
)

CREDIT_TASK_DETECTION = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS n_distinct, "
    f"CASE WHEN {'TRUE' if text else 'FALSE'} OR COUNT(DISTINCT {c}) <= 15 THEN 'classification' "
    f"ELSE 'regression' END AS task, "
    f"CASE WHEN COUNT(DISTINCT {c}) > 20 THEN 'regression' ELSE 'classification' END AS page_task "
    f"FROM credit_applications" for c, text in _CREDIT_COLUMNS)

_PREPROCESS_TEXT = ("c_charge_degree", "race", "sex", "score_text")
_PREPROCESS_FEATURES = ("age", "c_charge_degree", "race", "sex", "priors_count",
                        "days_b_screening_arrest", "decile_score", "score_text")

PREPROCESSED_SCREENINGS = "WITH " + _IMPUTED_CTE + """,
encoded AS (
  SELECT screening_id, is_recid, """ + ", ".join(
    f"CAST(DENSE_RANK() OVER (ORDER BY {c}) - 1 AS DOUBLE) AS {c}" if c in _PREPROCESS_TEXT else c
    for c in _PREPROCESS_FEATURES) + """
  FROM imputed),
st AS (
  SELECT """ + ", ".join(f"AVG({c}) AS m_{c}, STDDEV_POP({c}) AS s_{c}" for c in _PREPROCESS_FEATURES) + """
  FROM encoded)
SELECT screening_id, """ + ", ".join(
    f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in _PREPROCESS_FEATURES) + """,
       CAST(is_recid AS INTEGER) AS is_recid
FROM encoded CROSS JOIN st
"""

# The stored record tables: columns in table order, with whether each is a
# floating-point column and whether it is text.
_RECORD_SCHEMAS = {
    "census_records": [(c, False, c in ("workclass", "education", "marital_status", "occupation", "relationship",
                                        "race", "sex", "native_country", "income"))
                       for c in ("record_id", "survey_year", "age", "workclass", "fnlwgt", "education",
                                 "education_num", "marital_status", "occupation", "relationship", "race", "sex",
                                 "capital_gain", "capital_loss", "hours_per_week", "native_country", "income")],
    "screenings": [(c, c == "days_b_screening_arrest", c in ("c_charge_degree", "race", "sex", "score_text"))
                   for c in ("screening_id", "subject_id", "screened_at", "age", "c_charge_degree", "race",
                             "sex", "priors_count", "days_b_screening_arrest", "decile_score", "is_recid",
                             "score_text")],
    "credit_applications": [(c, False, t) for c, t in _CREDIT_COLUMNS],
    "decisions": [(c, c in ("score", "threshold"), c in ("model_id", "branch_id", "channel", "notes"))
                  for c in ("decision_id", "app_id", "model_id", "branch_id", "channel", "score", "threshold",
                            "pred", "override", "decided_at", "logged_at", "notes")],
    "raw_lines": [(c, False, c in ("file_name", "text")) for c in ("line_id", "file_name", "line_no", "text")],
}
_TARGET_NAMES = ("target", "label", "class", "y", "outcome", "response", "income")


def _target_choice(table: str) -> str:
    cols = _RECORD_SCHEMAS[table]
    named = [c for c, _, _ in cols if c.lower() in _TARGET_NAMES]
    if named:
        c = named[0]
        is_text = dict((n, t) for n, _, t in cols)[c]
        return (f"SELECT '{table}' AS table_name, '{c}' AS target, COUNT(DISTINCT {c}) AS n_distinct, "
                f"{'TRUE' if is_text else 'FALSE'} AS is_text FROM {table}")
    cands = [(i, c, t) for i, (c, f, t) in enumerate(cols) if not f]
    counts = " UNION ALL ".join(
        f"SELECT {i} AS pos, '{c}' AS col, {'TRUE' if t else 'FALSE'} AS is_text, "
        f"(SELECT COUNT(DISTINCT {c}) FROM {table}) AS nd" for i, c, t in cands)
    return (f"SELECT '{table}' AS table_name, arg_min(col, pos) AS target, arg_min(nd, pos) AS n_distinct, "
            f"arg_min(is_text, pos) AS is_text FROM ({counts}) WHERE nd < 30")


_TARGETS_CTE = "targets AS (" + " UNION ALL ".join(_target_choice(t) for t in _RECORD_SCHEMAS) + ")"

TARGET_GUESSES = "WITH " + _TARGETS_CTE + " SELECT table_name, target, n_distinct FROM targets"

ANALYZED_UPLOADS = "WITH " + _TARGETS_CTE + ", sizes AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows, {len(cols)} AS n_columns FROM {t}"
    for t, cols in _RECORD_SCHEMAS.items()) + """)
SELECT s.table_name, s.n_rows, CAST(s.n_columns AS INTEGER) AS n_columns, t.target,
       CASE WHEN t.target IS NULL THEN NULL
            WHEN t.is_text OR t.n_distinct <= 15 THEN 'classification' ELSE 'regression' END AS task
FROM sizes s LEFT JOIN targets t ON s.table_name = t.table_name
"""
