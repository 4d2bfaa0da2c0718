"""Study cohorts from admission diagnoses: emergency inpatients of one hospital and controls from elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.functions.codes import clean_icd10
from registrum.functions.dates import lit_date
from registrum.operators.relational import latest
from registrum.plans.context import as_context
from registrum.sources.staging import live_patients

# Conditions by the first and last diagnosis code (prefix) of each range that names them.
CONDITION_RANGES = {
    "heart_failure": [("I50", "I50")], "copd": [("J43", "J44")], "dementia": [("F00", "F03"), ("G30", "G30")],
    "renal_failure": [("N18.6", "N18.6"), ("Z99.2", "Z99.2")], "lung_fibrosis": [("J84", "J84")],
    "parkinsons": [("G20", "G20")], "kidney": [("N18", "N18")], "liver_failure": [("K72", "K72"), ("K70.4", "K70.4")],
    "alcohol": [("F10.2", "F10.2")], "bronchiectasis": [("J47", "J47")], "atrial_fibrillation": [("I48", "I48")],
    "cerebrovascular": [("I60", "I69")], "peripheral_vascular": [("I70.2", "I70.2"), ("I73", "I74")],
    "pulmonary_heart": [("I26", "I28")], "coronary": [("I20", "I25")], "osteoporosis": [("M80", "M81")],
    "arthritis": [("M05", "M06")], "chronic_liver": [("K70", "K70"), ("K73", "K74")],
}


def conditions_of(codes, ranges: dict[str, list[tuple[str, str]]]):
    """Names of the code ranges that any of an array of diagnosis codes falls in."""
    table = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(low).alias("low"), F.lit(high).alias("high"))
                      for name, spans in ranges.items() for low, high in spans])
    hit = F.filter(table, lambda r: F.exists(codes, lambda c: F.coalesce(
        F.substring(c, F.lit(1), F.length(r["low"])).between(r["low"], r["high"]), F.lit(False))))
    return F.array_distinct(F.transform(hit, lambda r: r["name"]))


def case_control_cohorts(spark, base=None, first_day: str = "2025-01-01", last_day: str = "2026-03-31",
                         ranges: dict[str, list[tuple[str, str]]] | None = None) -> DataFrame:
    """Living adults with an emergency admission and a listed condition, by whether the busiest hospital admitted them."""
    ctx = as_context(spark, base)
    spells = ctx.spells.filter(F.col("sk_patient_id").isNotNull())
    emergency = F.coalesce(F.col("spell_admission_method").startswith("2"), F.lit(False)) & F.col(
        "start_date").between(lit_date(first_day), lit_date(last_day))
    busiest = spells.filter(emergency).groupBy("provider_code").agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), "provider_code").head()
    index = busiest["provider_code"] if busiest else None
    codes = F.transform(F.concat(F.array("primary_diagnosis"), F.coalesce(
        "secondary_diagnoses", F.array().cast("array<string>"))), clean_icd10)
    found = conditions_of(codes, ranges or CONDITION_RANGES)
    per_person = spells.select("sk_patient_id", "provider_code", "start_date", emergency.alias("_urgent"),
                               found.alias("_found")).groupBy("sk_patient_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_found")))).alias("conditions"),
        F.count_if("_urgent").alias("emergency_spells"),
        F.max(F.when(F.col("_urgent"), F.col("start_date"))).alias("last_admission"),
        F.bool_or(F.col("_urgent") & (F.col("provider_code") == F.lit(index))).alias("_index"))
    people = latest(live_patients(ctx.t.patient, drop_dummy=False).filter(F.col("sk_patient_id").isNotNull()),
                    ["sk_patient_id"], [F.col("lds_start_date_time").desc(), F.col("id").desc()])
    chosen = per_person.filter((F.col("emergency_spells") > 0) & (F.size("conditions") > 0)).join(
        people.select("sk_patient_id", "birth_year", "death_year"), "sk_patient_id")
    chosen = chosen.filter((F.year("last_admission") - F.col("birth_year") >= 18) & F.col("death_year").isNull())
    return chosen.select("sk_patient_id", F.when(F.col("_index"), "high_risk").otherwise("control").alias("cohort"),
                         "conditions", F.size("conditions").alias("n_conditions"), "emergency_spells", "last_admission")
