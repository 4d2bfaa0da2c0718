"""Hospital activity and home areas by the practice people were registered with at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrum.functions.dates import fiscal_year_start, month_start
from registrum.operators.intervals import (asof_join, constant_count_intervals, merge_periods, overlap_join,
                                           version_at)
from registrum.operators.relational import latest
from registrum.plans.context import as_context
from registrum.plans.identity import registrations

FAR = "2100-01-01"


def attendances(ctx) -> DataFrame:
    """Emergency and outpatient attendances, repeated rows once."""
    return latest(ctx.t.hospital_attendance, ["attendance_id"], [F.col("lds_start_date_time").desc()])


def hospital_contacts(ctx) -> DataFrame:
    """Admissions, emergency attendances and kept outpatient appointments: ``activity_id, setting, sk_patient_id, day``."""
    spells = ctx.spells.select(F.col("visit_occurrence_id").alias("activity_id"), F.lit("inpatient").alias("setting"),
                               "sk_patient_id", F.col("start_date").alias("day"))
    seen = attendances(ctx).filter((F.col("setting") == "emergency")
                                   | ((F.col("setting") == "outpatient") & F.col("attendance_code").isin("5", "6")))
    return spells.unionByName(seen.select(F.col("attendance_id").alias("activity_id"), "setting", "sk_patient_id",
                                          F.col("attendance_date").alias("day")))


def with_person(ctx, rows: DataFrame) -> DataFrame:
    """Add ``person_id`` through the pseudonym; a shared pseudonym gives a row per person, an unknown one NULL."""
    known = rows.filter(F.col("sk_patient_id").isNotNull()).join(ctx.sk_person, "sk_patient_id", "left")
    return known.unionByName(rows.filter(F.col("sk_patient_id").isNull()).withColumn(
        "person_id", F.lit(None).cast("long")))


def hospital_activity_by_practice(spark, base=None) -> DataFrame:
    """Monthly hospital activity per practice of the day and setting, with a rate per 1,000 registered people.

    Each contact counts for the practice the person was registered with on that
    day, so a later move changes no earlier month.
    """
    ctx = as_context(spark, base)
    regs = registrations(ctx).select("id", "person_id", "practice_code", "start_date", "end_date")
    placed = version_at(with_person(ctx, hospital_contacts(ctx)), regs, "person_id", "day", ["practice_code"])
    monthly = placed.groupBy(F.coalesce("practice_code", F.lit("none")).alias("practice_code"),
                             month_start(F.col("day")).alias("month_start"), "setting").agg(
        F.count_distinct("activity_id").alias("activities"), F.count_distinct("person_id").alias("people"))
    last_day = F.date_sub(F.coalesce("end_date", F.lit(FAR).cast("date")), 1)
    sizes = constant_count_intervals(regs.withColumn("last_day", last_day).filter("last_day >= start_date"),
                                     "practice_code", "person_id", "start_date", "last_day")
    sized = asof_join(monthly.withColumn("_end", F.last_day("month_start")), sizes, ["practice_code"], "_end",
                      "start_date", ["count", "end_date"])
    held = F.when(F.col("end_date") >= F.col("_end"), F.col("count")).otherwise(0)
    registered = F.when(F.col("practice_code") != "none", F.coalesce(held, F.lit(0)).cast("long"))
    return sized.withColumn("registered", registered).select(
        "practice_code", "month_start", "setting", "activities", "people", "registered",
        F.try_divide(F.lit(1000.0) * F.col("activities"), F.col("registered")).alias("rate"))


def practice_catchment(spark, base=None, first_year: int = 2021, last_year: int = 2025) -> DataFrame:
    """Person-days that each practice's people lived in each small area, per financial year.

    Registrations and addresses are compared as periods: doubled ones are
    merged and limited to the years asked for, and each stretch that a
    registration shares with an address is then cut at the ends of financial
    years.
    """
    ctx = as_context(spark, base)
    low, high = F.make_date(F.lit(first_year), F.lit(4), F.lit(1)), F.make_date(F.lit(last_year + 1), F.lit(4), F.lit(1))

    def within(periods: DataFrame) -> DataFrame:
        return periods.withColumns({"start_date": F.greatest("start_date", low), "end_date": F.least("end_date", high)}).filter(
            "start_date < end_date")

    regs = merge_periods(registrations(ctx), ["person_id", "practice_code"])
    homes = ctx.t.patient_address.filter("start_date is not null and lsoa_code is not null").select(
        "person_id", "lsoa_code", F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date"))
    shared = overlap_join(within(regs), within(merge_periods(homes, ["person_id", "lsoa_code"])), ["person_id"])
    years = F.sequence(fiscal_year_start(F.col("start_date")), fiscal_year_start(F.date_sub("end_date", 1)))
    yearly = shared.withColumn("fiscal_year", F.explode(years))
    opens = F.make_date("fiscal_year", F.lit(4), F.lit(1))
    closes = F.make_date(F.col("fiscal_year") + 1, F.lit(4), F.lit(1))
    days = F.datediff(F.least("end_date", closes), F.greatest("start_date", opens))
    found = yearly.groupBy("practice_code", "lsoa_code", "fiscal_year").agg(
        F.count_distinct("person_id").alias("people"), F.sum(days).alias("person_days"))
    whole = F.sum("person_days").over(Window.partitionBy("practice_code", "fiscal_year"))
    return found.withColumn("share", F.col("person_days") / whole)
