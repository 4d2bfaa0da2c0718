"""Scores that rank people with several conditions for joint care planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.functions.dates import lit_date, months_back
from registrum.plans.activity import finished_appointments, waiting_list_current
from registrum.plans.attribution import attendances
from registrum.plans.care_gaps import asthma_care_gaps
from registrum.plans.context import AS_OF, as_context
from registrum.plans.identity import golden_demographics
from registrum.plans.medications import current_repeat_medications
from registrum.plans.profiles import behavioural_risk
from registrum.plans.programmes import bp_control
from registrum.plans.registers import condition_matrix, smi_register

COUNTED_CONDITIONS = ("af", "chd", "hf", "hyp", "stroke", "ast", "diab", "ckd")
# Points for needs that make it harder to use care.
NEED_POINTS = {"LANG_OTHER": 5, "LD_DX": 10, "MSK_DX": 10}


def yearly_use(ctx, as_of: str = AS_OF) -> DataFrame:
    """Per person, a year's use of care: emergency and outpatient attendances, GP appointments, beds and waits."""
    year = (months_back(as_of, 12), lit_date(as_of))
    seen = attendances(ctx).filter(F.col("attendance_date").between(*year)).join(ctx.sk_person, "sk_patient_id")
    outpatient = F.col("setting") == "outpatient"
    hospital = seen.groupBy("person_id").agg(
        F.count_if(F.col("setting") == "emergency").alias("ae"),
        F.count_if(outpatient & F.col("attendance_code").isin("5", "6")).alias("op"),
        F.count_distinct(F.when(outpatient, F.col("treatment_function_code"))).alias("specialties"),
        F.count_distinct(F.when(outpatient, F.col("provider_code"))).alias("providers"))
    gp = finished_appointments(ctx).filter(F.to_date("start_date").between(*year)).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("gp"))
    stay = F.greatest(F.coalesce(F.datediff("end_date", "start_date"), F.lit(0)), F.lit(0))
    beds = ctx.person_spells.filter(F.col("start_date").between(*year)).groupBy("person_id").agg(F.sum(stay).alias("beds"))
    waits = waiting_list_current(ctx).join(ctx.sk_person, "sk_patient_id").groupBy("person_id").agg(
        F.count_distinct("pathway_id").alias("waits"), F.count_distinct("provider_code").alias("sites"),
        F.max(F.col("multi_provider").cast("int")).alias("spread"))
    return hospital.join(gp, "person_id", "full").join(beds, "person_id", "full").join(waits, "person_id", "full")


def priority_scores(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Activation, coordination and treatment scores of adults with many conditions or outpatient visits.

    Activation is high for people who use emergency care rather than their GP,
    coordination for those whom many hospital services see, and treatment for
    those whose conditions and habits are not under control.
    """
    ctx = as_context(spark, base)
    people = golden_demographics(ctx, as_of=as_of).filter(~F.col("is_deceased") & (F.col("age") >= 18)).select(
        "person_id", "age")
    conditions = sum(F.col(c).cast("int") for c in COUNTED_CONDITIONS)
    matrix = condition_matrix(ctx, as_of=as_of).select("person_id", "n_conditions", conditions.alias("_listed"))
    found = people.join(matrix, "person_id", "left").join(yearly_use(ctx, as_of), "person_id", "left")
    found = found.fillna(0).filter((F.col("op") > 2) | (F.col("_listed") > 3))
    needs = ctx.coded(list(NEED_POINTS), programmes=True).filter(F.col("event_date") <= lit_date(as_of))
    needs = needs.groupBy("person_id").agg(sum(
        F.max(F.when(F.col("cluster_id") == c, points).otherwise(0)) for c, points in NEED_POINTS.items()).alias("_needs"))
    extras = (
        needs, smi_register(ctx, as_of=as_of).select("person_id", F.lit(10).alias("_smi")),
        behavioural_risk(ctx, as_of=as_of).select("person_id", F.col("risk_points").alias("_habits")),
        current_repeat_medications(ctx, as_of=as_of).select("person_id", F.col("n_current").alias("_drugs")),
        asthma_care_gaps(ctx, as_of=as_of).select("person_id", (F.col("n_gaps") + 4 * (
            F.col("reliever_only_12m").cast("int") + F.col("relievers_3_plus_12m").cast("int"))).alias("_gaps")),
        bp_control(ctx, as_of=as_of).select(
            "person_id", F.when(F.col("recent") & ~F.col("controlled"), 5).otherwise(0).alias("_pressure")))
    for extra in extras:
        found = found.join(extra, "person_id", "left")
    ae, gp, op = F.col("ae"), F.col("gp"), F.col("op")
    return found.fillna(0).select(
        "person_id",
        ((ae + 10) / (gp + 10) / 2 - gp + F.when(ae > gp, 5).otherwise(0) + F.col("_needs") + F.col("_smi"))
        .cast("double").alias("activation"),
        (F.col("waits") * F.col("sites") + op / 3 + 2 * (F.col("providers") + F.col("specialties")) - 4 * gp - ae
         - F.col("beds") + 3 + 2 * F.col("spread")).cast("double").alias("coordination"),
        (F.col("_habits") + F.col("n_conditions") + ae - 2 * gp + F.col("_drugs") / 2 - F.col("age") / 5 + F.col("_gaps")
         + F.col("_pressure")).cast("double").alias("treatment"))
