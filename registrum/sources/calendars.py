"""Generated relations: the month spine and literal parameter tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.functions.dates import fiscal_year_start, lit_date


def date_spine(spark: SparkSession, as_of: str | _dt.date, months: int = 120) -> DataFrame:
    """The ``months`` calendar months that end before the month of ``as_of``.

    One row per month (oldest first by ``month_start``) with its end, year,
    quarter, labels, and the April-to-March fiscal year and quarter.  The
    rows are generated by Spark from a range, so nothing is built on the
    driver.
    """
    first = F.trunc(lit_date(as_of), "month")
    m = (spark.range(1, months + 1)
         .select(F.add_months(first, -F.col("id").cast("int")).alias("month_start")))
    fy = fiscal_year_start(F.col("month_start"))
    return m.select(
        "month_start", F.last_day("month_start").alias("month_end"),
        F.year("month_start").alias("year"), F.month("month_start").alias("month"),
        F.quarter("month_start").alias("quarter"),
        F.date_format("month_start", "yyyy-MM").alias("month_key"),
        F.date_format("month_start", "MMM yyyy").alias("month_label"),
        fy.alias("fiscal_year_start"),
        F.concat(fy.cast("string"), F.lit("/"),
                 F.lpad(((fy + 1) % 100).cast("string"), 2, "0")).alias("fiscal_year_label"),
        (F.floor(((F.month("month_start") + 8) % 12) / 3) + 1).cast("int").alias("fiscal_quarter"))


def parameter_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """A small literal relation of parameters (campaign dates, lookbacks, switches).

    ``schema`` is a DDL string; rows are dicts keyed by its column names.
    Parameter tables are tiny and fixed, so joins to them can be broadcast.
    """
    names = [part.strip().split(" ", 1)[0] for part in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
