"""Parsing of uploaded text lines, and the CSV/JSON round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from equiaudit.plans import census
from equiaudit.sources import raw_text

HEADER = "id,age,c_charge_degree,race,sex,priors_count,days_b_screening_arrest,decile_score,is_recid,score_text"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string")


def test_screening_csv_rules(spark):
    # Invented upload lines for the test, covering quoting, null tokens and bad rows.
    rows = [
        (1, "screenings/a.csv", 1, HEADER),
        (2, "screenings/a.csv", 2, '1,25,F,"Caucasian","Male",0,-1.0,3,0,Low'),
        (3, "screenings/a.csv", 3, '2,30,M,"African-American, Other",Female,NA,2.5,4,1," N/A "'),
        (4, "screenings/a.csv", 4, "   "),
        (5, "screenings/a.csv", 5, HEADER),
        (6, "screenings/a.csv", 6, "3,xx,M,Other,Male,1,0,1,0,Low"),
        (7, "screenings/a.csv", 7, "4,40,M,Other,Male,1,abc,1,0,Low"),
        (8, "screenings/a.csv", 8, "5,41,M,Other"),
        (9, "screenings/a.csv", 9, "6,42,#N/A,Other,Male,2,1e1,5,-1,High"),
        (10, "census/x.data", 1, "ignored"),
    ]
    parsed = raw_text.parse_screening_csv(_lines(spark, rows))
    got = {r.line_no: r for r in parsed.rows.collect()}
    assert set(got) == {2, 3, 9}
    assert got[2].race == "Caucasian" and got[2].sex == "Male" and got[2].screening_id == 1
    assert got[3].race == "African-American, Other" and got[3].priors_count is None
    assert got[3].score_text is None and got[3].days_b_screening_arrest == 2.5
    assert got[9].c_charge_degree is None and got[9].days_b_screening_arrest == 10.0
    bad = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert set(bad) == {6, 7, 8}
    assert "age" in bad[6] and "days_b_screening_arrest" in bad[7] and "fields" in bad[8]


def test_headerless_census_rules(spark):
    # Invented census lines for the test: unknown markers, bad integers, wrong counts.
    good = "39, State-gov, 77516, Bachelors, 13, Never-married, Adm-clerical, Not-in-family, White, Male, 2174, 0, 40, United-States, <=50K."
    rows = [
        (1, "census/a.data", 1, good),
        (2, "census/a.data", 2, good.replace("State-gov", "?")),
        (3, "census/a.data", 3, good.replace("39,", "3x,")),
        (4, "census/a.data", 4, good + ", extra"),
        (5, "census/a.data", 5, ""),
        (6, "census/a.data", 6, good),
    ]
    parsed = raw_text.parse_census_lines(_lines(spark, rows))
    got = {r.line_no: r for r in parsed.rows.collect()}
    assert set(got) == {1, 2, 6}
    assert got[2].workclass is None and got[1].income == "<=50K."
    assert {r.line_no for r in parsed.quarantine.collect()} == {3, 4}
