"""Rule, banding, calendar, code and age operators against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from registrum.functions.ages import age_attributes, school_age_flags
from registrum.functions.codes import clean_name, clean_org_code
from registrum.sources.calendars import date_spine, parameter_table

D = dt.date


def test_date_spine_ends_before_the_current_month(spark):
    rows = date_spine(spark, "2026-03-31", 24).orderBy("month_start").collect()
    assert len(rows) == 24
    assert (rows[0].month_start, rows[-1].month_start) == (D(2024, 3, 1), D(2026, 2, 1))
    feb = rows[-1]
    assert (feb.month_end, feb.fiscal_year_start, feb.fiscal_year_label, feb.fiscal_quarter) == \
        (D(2026, 2, 28), 2025, "2025/26", 4)
    apr = [r for r in rows if r.month_start == D(2025, 4, 1)][0]
    assert (apr.fiscal_year_label, apr.fiscal_quarter, apr.quarter) == ("2025/26", 1, 2)
    params = parameter_table(spark, [{"campaign": "c1", "start": D(2025, 9, 1)}],
                             "campaign string, start date, lookback_days int")
    assert [tuple(r) for r in params.collect()] == [("c1", D(2025, 9, 1), None)]


def test_clean_org_code_and_name(spark):
    df = spark.createDataFrame([("rrv01",), ("RRV",), ("R1K02 ",), (None,)], "c string")
    known = spark.createDataFrame([("RRV",), ("R1K02",)], "org_code string")
    got = [r.c for r in clean_org_code(df, "c", known).collect()]
    assert sorted(got, key=str) == sorted(["RRV", "RRV", "R1K02", None], key=str)
    names = spark.createDataFrame([(" THE NHS GP SURGERY. ", None), (None, "pcn north")],
                                  "n string, f string")
    got = [r.x for r in names.select(clean_name(F.col("n"), F.col("f")).alias("x")).collect()]
    assert got == ["The NHS GP Surgery", "PCN North"]


def test_age_attributes_and_school_flags(spark):
    rows = [(D(1990, 6, 15), D(2026, 3, 31), None), (D(1941, 1, 1), D(2026, 3, 31), D(2020, 5, 1)),
            (D(2019, 12, 1), D(2026, 3, 31), None), (D(2012, 10, 1), D(2026, 3, 31), None)]
    df = spark.createDataFrame(rows, "b date, on date, d date")
    cols = {**age_attributes(F.col("b"), F.col("on"), F.col("d")),
            **school_age_flags(F.col("b"), F.col("on"))}
    out = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert [r.age for r in out] == [35, 79, 6, 13]
    assert [r.age_band_nhs for r in out] == ["35-44", "75-84", "5-14", "5-14"]
    assert [r.age_band_esp for r in out] == ["35-39", "75-79", "5-9", "10-14"]
    assert [r.age_life_stage for r in out] == ["Adult", "Elderly", "Child", "Adolescent"]
    assert [r.is_primary_school_age for r in out] == [False, False, True, False]
    assert [r.is_secondary_school_age for r in out] == [False, False, False, True]
