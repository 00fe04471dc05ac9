from __future__ import annotations

import pytest

#: Made up for the tests: texts with what real tables hold now and then.
ODD_TEXTS = [None, "", " \t\n ", "one", "two words", "a b c d e f g h i j k\n\na b c d e f g h i j k\n",
             "é" * 40 + "\nÉ" * 3, "x" * 70_000, "漢字 かな \x85\xa0tail", "The line that is shared\r\n  the LINE that is shared "]


@pytest.fixture
def odd_documents(spark):
    """Odd texts, repeated rows, a repeated id and columns whose names clash with results."""
    rows = [(i, t, "en", "s", 1, 0.5) for i, t in enumerate(ODD_TEXTS)]
    rows += rows[-2:] + [(3, "another text of id three", None, None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_tokens int, score double")


@pytest.fixture
def stored_documents(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/documents.parquet")
