"""Person-level profiles: a wide dashboard row and lifestyle risk.

Every input is first reduced to at most one row per person, so the profile is
a chain of left joins on ``person_id`` that never changes the grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrum.functions.ages import age_attributes, school_age_flags
from registrum.functions.dates import lit_date, months_back, safe_make_date
from registrum.operators.relational import latest, left_join_nullable_key
from registrum.operators.rules import band_score
from registrum.plans.context import AS_OF, as_context


def person_profile(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """One wide row per person: demographics, practice, geography, registers and statuses.

    Everyone with a live, non-dummy practice record appears once, whether or
    not currently registered (``is_registered`` says which), so that
    dashboards can filter rather than lose people.
    """
    from registrum.plans.identity import golden_demographics, person_geography, person_practice
    from registrum.plans.measurements import latest_ethnicity, smoking_status_frame
    from registrum.plans.registers import MATRIX_FLAGS, register_flags

    ctx = as_context(spark, base)
    demo = golden_demographics(ctx, as_of=as_of)
    practice = person_practice(ctx, as_of).withColumn("is_registered", F.lit(True))
    geo = person_geography(ctx).select("person_id", "lsoa_code", "postcode_hash")
    dwelling = (geo.filter(F.col("postcode_hash").isNotNull())
                .groupBy("postcode_hash").agg(F.count_distinct("person_id").alias("household_size")))
    geo = left_join_nullable_key(geo, dwelling, "postcode_hash")
    eth = latest_ethnicity(ctx).select("person_id", "ethnicity")
    smoke = smoking_status_frame(ctx, as_of).select("person_id",
                                                    F.col("status").alias("smoking_status"))
    flags = register_flags(ctx, as_of)
    out = (demo.join(practice, "person_id", "left").join(geo, "person_id", "left")
           .join(eth, "person_id", "left").join(smoke, "person_id", "left")
           .join(flags, "person_id", "left"))
    on = [F.coalesce(F.col(n), F.lit(False)).alias(f"on_{n}_register") for n in MATRIX_FLAGS]
    n = sum(F.coalesce(F.col(c), F.lit(False)).cast("int") for c in MATRIX_FLAGS)
    birth = safe_make_date(F.col("birth_year"), F.coalesce(F.col("birth_month"), F.lit(1)))
    ages = age_attributes(birth, lit_date(as_of), F.col("death_date"))
    school = school_age_flags(birth, lit_date(as_of))
    bands = [ages[b].alias(b) for b in ("age_band_5y", "age_band_nhs", "age_band_esp",
                                        "age_life_stage")]
    return out.select(
        "person_id", "gender", "birth_year", "birth_month", "age", *bands,
        *[c.alias(k) for k, c in school.items()], "death_date", "is_deceased",
        "practice_code", F.coalesce(F.col("is_registered"), F.lit(False)).alias("is_registered"),
        "lsoa_code", F.col("household_size").cast("int").alias("household_size"),
        F.coalesce(F.col("ethnicity"), F.lit("unknown")).alias("ethnicity"),
        F.coalesce(F.col("smoking_status"), F.lit("unknown")).alias("smoking_status"),
        *on, n.cast("int").alias("n_conditions"))


# Alcohol evidence: AUDIT-C scores (0-12, value on the code, banded by the
# published cut points) and coded drinking levels; increasing risk (a score of
# 5 or more) and above count as a lifestyle risk.
ALCOHOL_CLUSTERS = {"audit_c": "ALC_AUDITC", "higher_risk": "ALC_HIGHER", "non_drinker": "ALC_NON"}
ALCOHOL_RISK_BANDS = ("increasing_risk", "higher_risk", "possible_dependence")

# Points per lifestyle risk factor, used to rank people for intervention.
RISK_POINTS = {"current_smoker": 3, "severe_obesity": 3, "obesity": 2, "alcohol_risk": 2}


def behavioural_risk(spark, base=None, as_of: str = AS_OF, lookback_months: int = 24
                     ) -> DataFrame:
    """Lifestyle risk per person from latest BMI, smoking and alcohol at ``as_of``.

    Latest BMI (derived if needed) and alcohol evidence count only within
    ``lookback_months``; smoking status uses the full history so that never
    smokers who once smoked read as ex-smokers.  Risk points add up per
    factor; ``risk_rank`` ranks people within their practice by points (1 is
    highest risk), so the ranking is computed per practice, never globally.
    """
    from registrum.plans.identity import person_practice
    from registrum.plans.measurements import derived_bmi, smoking_status_frame

    ctx = as_context(spark, base)
    ref, since = lit_date(as_of), months_back(as_of, lookback_months)
    bmi = derived_bmi(ctx).filter(F.col("event_date").between(since, ref))
    bmi = latest(bmi, ["person_id"], [F.col("event_date").desc(), F.col("bmi").desc()]).select(
        "person_id", "bmi", F.col("band").alias("bmi_band"))
    smoke = smoking_status_frame(ctx, as_of).select("person_id",
                                                    F.col("status").alias("smoking_status"))
    alc = ctx.coded(list(ALCOHOL_CLUSTERS.values()), programmes=True).filter(
        F.col("event_date").between(since, ref))
    is_score = F.col("cluster_id") == ALCOHOL_CLUSTERS["audit_c"]
    alc = latest(alc.filter(~is_score | F.col("result_value").between(0, 12)), ["person_id"],
                 [F.col("event_date").desc(), F.col("id").desc()])
    alc_status = (F.when(is_score, band_score(F.col("result_value"), "audit_c"))
                  .when(F.col("cluster_id") == ALCOHOL_CLUSTERS["higher_risk"], "higher_risk")
                  .otherwise("non_drinker"))
    alc = alc.select("person_id", alc_status.alias("alcohol_status"))
    people = person_practice(ctx, as_of)
    out = (people.join(bmi, "person_id", "left").join(smoke, "person_id", "left")
           .join(alc, "person_id", "left"))
    factors = {
        "current_smoker": F.col("smoking_status") == "current",
        "severe_obesity": F.col("bmi") >= 40,
        "obesity": (F.col("bmi") >= 30) & (F.col("bmi") < 40),
        "alcohol_risk": F.col("alcohol_status").isin(*ALCOHOL_RISK_BANDS),
    }
    flags = {k: F.coalesce(v, F.lit(False)) for k, v in factors.items()}
    points = sum(F.when(flags[k], RISK_POINTS[k]).otherwise(0) for k in factors)
    n = sum(flags[k].cast("int") for k in factors)
    out = out.select("person_id", "practice_code", "bmi", "bmi_band",
                     F.coalesce("smoking_status", F.lit("unknown")).alias("smoking_status"),
                     F.coalesce("alcohol_status", F.lit("unknown")).alias("alcohol_status"),
                     *[v.alias(k) for k, v in flags.items()],
                     n.cast("int").alias("n_risk_factors"), points.cast("int").alias("risk_points"))
    level = (F.when(F.col("risk_points") >= 5, "high").when(F.col("risk_points") >= 2, "moderate")
             .otherwise("low"))
    # A dense rank depends only on the distinct point totals of the practice, so
    # those are ranked (at most one row per practice and total) and joined back:
    # no practice's people are ever sorted in one task.  The ranked table is
    # bounded by practices x possible totals (16 combinations of four factors),
    # so it is broadcast.
    levels = out.select("practice_code", "risk_points").distinct()
    levels = levels.withColumn("risk_rank", F.dense_rank().over(
        Window.partitionBy("practice_code").orderBy(F.col("risk_points").desc())))
    return (out.join(levels, ["practice_code", "risk_points"], "left")
            .withColumn("risk_level", level)
            .select(*out.columns, "risk_level", "risk_rank"))
