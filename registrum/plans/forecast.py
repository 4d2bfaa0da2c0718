"""Estimated risk of unplanned hospital care, learned from past records."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrum.functions.ages import age_from_birth_month
from registrum.functions.dates import lit_date
from registrum.plans.activity import finished_appointments
from registrum.plans.attribution import attendances
from registrum.plans.context import as_context
from registrum.plans.identity import golden_demographics
from registrum.session import job_dir

KINDS = ("emergency_spell", "planned_spell", "emergency", "outpatient", "appointment", "observation")
ADULT = 18
PENALTY = 0.01


def dated_care(ctx) -> DataFrame:
    """Everything recorded about a person's care as ``person_id, day, kind``."""
    emergency = F.coalesce(F.col("spell_admission_method").startswith("2"), F.lit(False))
    feeds = (
        ctx.person_spells.select("person_id", F.col("start_date").alias("day"),
                                 F.when(emergency, "emergency_spell").otherwise("planned_spell").alias("kind")),
        attendances(ctx).join(ctx.sk_person, "sk_patient_id").select(
            "person_id", F.col("attendance_date").alias("day"), F.col("setting").alias("kind")),
        finished_appointments(ctx).select("person_id", F.to_date("start_date").alias("day"),
                                          F.lit("appointment").alias("kind")),
        ctx.live_obs.select("person_id", F.col("event_date").alias("day"), F.lit("observation").alias("kind")))
    return reduce(DataFrame.unionByName, feeds)


def unplanned_care_risk(spark, base=None, index: str = "2025-03-31", until: str = "2026-03-31") -> DataFrame:
    """Each living adult's probability of an emergency admission or attendance after ``index`` up to ``until``.

    A logistic regression on age and on counts of earlier care, over the last
    year and ever, learns from three quarters of the people.  The others
    (``held_out``) show how well it predicts.  If the people to learn from all
    had one outcome, or there are none, everybody gets their share of it (0
    without any).  Training reads the people many times, so they are stored
    once below the shared folder, and all care records are read only for that.
    """
    ctx = as_context(spark, base)
    day, last_year = lit_date(index), F.col("day") > F.add_months(lit_date(index), -12)
    past, counts = F.col("day") <= day, []
    for kind in KINDS:
        own = past & (F.col("kind") == kind)
        counts += [F.count_if(own).alias(f"{kind}_ever"), F.count_if(own & last_year).alias(f"{kind}_year")]
    unplanned = F.col("kind").isin("emergency_spell", "emergency") & (F.col("day") > day) & (F.col("day") <= lit_date(until))
    care = dated_care(ctx).groupBy("person_id").agg(F.bool_or(F.coalesce(unplanned, F.lit(False))).alias("unplanned"), *counts)
    adults = golden_demographics(ctx).select(
        "person_id", "death_date", age_from_birth_month(F.col("birth_year"), F.col("birth_month"), day).alias("age")).filter(
        (F.col("age") >= ADULT) & (F.col("death_date").isNull() | (F.col("death_date") > day)))
    names = [f"{kind}_{span}" for kind in KINDS for span in ("ever", "year")]
    rows = adults.join(care, "person_id", "left").select(
        "person_id", F.coalesce("unplanned", F.lit(False)).alias("unplanned"),
        (F.crc32(F.col("person_id").cast("string")) % 4 == 2).alias("held_out"),
        F.col("age").cast("double").alias("age"), (F.col("age") * F.col("age") / 100).alias("age_squared"),
        *[F.log1p(F.coalesce(n, F.lit(0))).alias(n) for n in names])
    stored = job_dir(ctx.spark, "unplanned_care_risk")
    rows.write.parquet(stored)
    rows = ctx.spark.read.schema(rows.schema).parquet(stored)
    known = rows.filter(~F.col("held_out")).withColumn("label", F.col("unplanned").cast("double"))
    share = known.agg(F.avg("label")).first()[0] or 0.0
    if 0 < share < 1:
        inputs = ["age", "age_squared", *names]
        model = LogisticRegression(regParam=PENALTY).fit(
            VectorAssembler(inputCols=inputs, outputCol="features").transform(known))
        # As an expression: a fitted model holds its session, which cannot always be sent to tasks.
        terms = [F.col(n) * float(c) for n, c in zip(inputs, model.coefficients)]
        risk = 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(float(model.intercept)))))
    else:
        risk = F.lit(float(share))
    return rows.select("person_id", "unplanned", "held_out", risk.alias("risk"))
