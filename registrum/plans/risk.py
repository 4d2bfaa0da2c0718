"""Risk stratification, case finding and admission-risk inputs.

These jobs combine the latest readings, register membership and recent
prescribing per person.  Each input is reduced to one row per person before
the joins, so every join is on ``person_id`` between tables of at most one row
per person, and tier rules are evaluated as ordered ``when`` chains.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrum.functions.ages import calendar_year_age
from registrum.functions.dates import end_of_day, lit_date, months_back
from registrum.operators.relational import latest
from registrum.plans.context import AS_OF, as_context

# Extra BNF prefixes used by case finding and admission-risk features, beside
# the classes of the prescribing recency report: loop and other diuretics,
# non-steroidal anti-inflammatories, proton pump inhibitors, systemic steroids.
EXTRA_DRUG_CLASS_BNF_PREFIXES = {
    "diuretic": ("0202",),
    "nsaid": ("1001",),
    "ppi": ("0103050",),
    "systemic_steroid": ("0603",),
}

TIER_ORDER = ("unknown", "low", "medium", "high")


@dataclass(frozen=True)
class TierRule:
    """One tier of one condition: the first rule (by list order) that holds wins."""

    condition: str
    tier: str
    predicate: str


# Exclusive tiers per long-term condition, in evaluation order.  Predicates are
# SQL over one row per person holding the latest readings (NULL when absent).
TIER_RULES = (
    TierRule("diabetes", "unknown", "hba1c IS NULL"),
    TierRule("diabetes", "high", "hba1c > 75"),
    TierRule("diabetes", "medium", "hba1c > 58"),
    TierRule("diabetes", "low", "TRUE"),
    TierRule("hypertension", "unknown", "systolic IS NULL"),
    TierRule("hypertension", "high", "systolic >= 160 OR diastolic >= 100"),
    TierRule("hypertension", "medium", "systolic >= 140 OR diastolic >= 90"),
    TierRule("hypertension", "low", "TRUE"),
    TierRule("ckd", "unknown", "egfr IS NULL"),
    TierRule("ckd", "high", "egfr < 30"),
    TierRule("ckd", "medium", "egfr < 45"),
    TierRule("ckd", "low", "TRUE"),
    TierRule("af", "high", "NOT coalesce(on_anticoagulant, FALSE)"),
    TierRule("af", "low", "TRUE"),
)

# Which register flag puts a person in each condition's stratification.
TIER_CONDITION_REGISTER = {"diabetes": "diab", "hypertension": "hyp", "ckd": "ckd", "af": "af"}


def latest_readings(ctx, as_of: str = AS_OF, lookback_months: int = 15) -> DataFrame:
    """Latest HbA1c (IFCC), blood pressure, eGFR and cholesterol per person.

    Only readings within ``lookback_months`` before ``as_of`` count; a reading
    older than that leaves the value NULL ('unknown').
    """
    from registrum.plans.measurements import (blood_pressure_frame, hba1c_standardised,
                                              valid_egfr)

    ref, since = lit_date(as_of), months_back(as_of, lookback_months)

    def newest(df: DataFrame, date_col: str, cols: dict[str, Column]) -> DataFrame:
        d = F.to_date(F.col(date_col))
        cur = df.filter((d <= ref) & (d >= since))
        cur = latest(cur, ["person_id"], [F.col(date_col).desc(), *[c.desc() for c in cols.values()]])
        return cur.select("person_id", *[c.alias(n) for n, c in cols.items()],
                          d.alias(f"{next(iter(cols))}_date"))

    hb = newest(hba1c_standardised(ctx), "event_date", {"hba1c": F.col("ifcc")})
    bp = newest(blood_pressure_frame(ctx), "reading_time",
                {"systolic": F.col("systolic"), "diastolic": F.col("diastolic")})
    eg = newest(valid_egfr(ctx), "event_date", {"egfr": F.col("result_value")})
    ch = newest(ctx.coded(["CHOL"]).filter(F.col("result_value").between(0.5, 20)), "event_date",
                {"cholesterol": F.col("result_value")})
    return (hb.join(bp, "person_id", "full").join(eg, "person_id", "full")
            .join(ch, "person_id", "full"))


def class_orders(ctx, as_of: str, months: int, classes: dict[str, tuple[str, ...]]) -> DataFrame:
    """Live orders in the ``months`` before ``as_of`` with one row per drug class."""
    from registrum.plans.medications import drug_classes

    orders = ctx.staged_orders.filter(
        F.col("order_date").between(months_back(as_of, months), lit_date(as_of))
        & F.col("bnf_code").isNotNull())
    return orders.withColumn("drug_class", F.explode(drug_classes(F.col("bnf_code"), classes)))


def _tier_expr(rules: list[TierRule]) -> Column:
    out = None
    for r in rules:
        out = (F.when(F.expr(r.predicate), F.lit(r.tier)) if out is None
               else out.when(F.expr(r.predicate), F.lit(r.tier)))
    return out


def risk_stratification_tiers(spark, base=None, as_of: str = AS_OF,
                              rules: tuple[TierRule, ...] = TIER_RULES) -> DataFrame:
    """Exclusive risk tier per person and long-term condition, plus an overall tier.

    People enter a condition's stratification through its register at
    ``as_of``; the first matching rule of the condition sets the tier.  The
    overall row takes the highest tier across the person's conditions and
    counts how many are high.
    """
    from registrum.plans.medications import DRUG_CLASS_BNF_PREFIXES
    from registrum.plans.registers import register_flags

    ctx = as_context(spark, base)
    flags = register_flags(ctx, as_of)
    anticoag = (class_orders(ctx, as_of, 6, DRUG_CLASS_BNF_PREFIXES)
                .filter(F.col("drug_class") == "anticoagulant")
                .select("person_id").distinct().withColumn("on_anticoagulant", F.lit(True)))
    wide = (flags.join(latest_readings(ctx, as_of), "person_id", "left")
            .join(anticoag, "person_id", "left"))
    conditions = list(dict.fromkeys(r.condition for r in rules))
    evidence = {"diabetes": "hba1c", "hypertension": "systolic", "ckd": "egfr", "af": None}
    per_condition = []
    for c in conditions:
        member = F.coalesce(F.col(TIER_CONDITION_REGISTER[c]), F.lit(False))
        ev = evidence.get(c)
        per_condition.append(F.when(member, F.struct(
            F.lit(c).alias("condition"),
            _tier_expr([r for r in rules if r.condition == c]).alias("tier"),
            (F.col(ev).cast("double") if ev else F.lit(None).cast("double")).alias("evidence_value"),
            (F.col(f"{ev}_date") if ev else F.lit(None).cast("date")).alias("evidence_date"))))
    long = (wide.select("person_id", F.explode(F.array_compact(F.array(*per_condition))).alias("x"))
            .select("person_id", "x.*"))
    rank = F.create_map(*[x for i, t in enumerate(TIER_ORDER) for x in (F.lit(t), F.lit(i))])
    overall = long.groupBy("person_id").agg(
        F.max(rank[F.col("tier")]).alias("_r"),
        F.count_if(F.col("tier") == "high").alias("n_high"))
    overall = overall.select(
        "person_id", F.lit("overall").alias("condition"),
        F.element_at(F.array(*[F.lit(t) for t in TIER_ORDER]), F.col("_r") + 1).alias("tier"),
        F.col("n_high").cast("double").alias("evidence_value"),
        F.lit(None).cast("date").alias("evidence_date"))
    return long.unionByName(overall)


def case_finding_indicators(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """People whose records suggest a missed diagnosis or treatment, one row per indicator.

    Indicators: anticoagulant without an AF diagnosis; two low eGFRs or a
    raised ACR without a kidney code; total cholesterol >= 7.5 with no statin
    and no cardiovascular disease; HbA1c >= 48 without a current diabetes
    diagnosis; last two clinic readings >= 140/90 without hypertension;
    cardiac glycoside without heart failure or AF; a child aged 5-17 with two
    or more asthma inhaler issues in 12 months and no asthma code.
    """
    from registrum.plans.identity import golden_demographics
    from registrum.plans.measurements import blood_pressure_frame, hba1c_standardised, valid_acr
    from registrum.plans.medications import DRUG_CLASS_BNF_PREFIXES
    from registrum.plans.programmes import ckd_case_finding

    ctx = as_context(spark, base)
    ref = lit_date(as_of)
    alive = golden_demographics(ctx, as_of=as_of).filter(~F.col("is_deceased")).select(
        "person_id", calendar_year_age(F.col("birth_year"), as_of).alias("age"))
    ever = (ctx.coded(["AF_DX", "CKD_DX", "CKD_12", "CHD_DX", "STROKE_DX", "DIAB_DX", "DIAB_RES",
                       "HYP_DX", "HF_DX", "AST_DX"])
            .filter(F.col("clinical_ts") <= end_of_day(as_of))
            .groupBy("person_id").agg(
                *[F.bool_or(F.col("cluster_id").isin(*cs)).alias(n) for n, cs in {
                    "af": ["AF_DX"], "kidney": ["CKD_DX", "CKD_12"], "cvd": ["CHD_DX", "STROKE_DX"],
                    "hyp": ["HYP_DX"], "hf": ["HF_DX"], "asthma": ["AST_DX"]}.items()],
                F.max(F.when(F.col("cluster_id") == "DIAB_DX", F.col("clinical_ts"))).alias("_dd"),
                F.max(F.when(F.col("cluster_id") == "DIAB_RES", F.col("clinical_ts"))).alias("_dr")))
    ever = ever.withColumn("diabetes", F.col("_dd").isNotNull()
                           & (F.col("_dr").isNull() | (F.col("_dd") > F.col("_dr"))))
    classes = class_orders(ctx, as_of, 12, DRUG_CLASS_BNF_PREFIXES).groupBy("person_id").agg(
        F.max(F.when(F.col("drug_class") == "anticoagulant", F.col("order_date"))).alias("anticoag"),
        F.max(F.when(F.col("drug_class") == "statin", F.col("order_date"))).alias("statin"),
        F.max(F.when(F.col("drug_class") == "glycoside", F.col("order_date"))).alias("glycoside"))
    inhalers = (ctx.drug_orders(["AST_DRUG"])
                .filter(F.col("order_date").between(months_back(as_of, 12), ref))
                .groupBy("person_id").agg(F.count_distinct("id").alias("inhaler_issues"),
                                          F.max("order_date").alias("inhaler_date")))
    hb = latest(hba1c_standardised(ctx).filter(F.col("event_date") <= ref), ["person_id"],
                [F.col("event_date").desc(), F.col("id").desc()]).select(
        "person_id", F.col("ifcc").alias("hba1c"), F.col("event_date").alias("hba1c_date"))
    acr = latest(valid_acr(ctx).filter(F.col("event_date") <= ref), ["person_id"],
                 [F.col("event_date").desc(), F.col("id").desc()]).select(
        "person_id", F.col("result_value").alias("acr"), F.col("event_date").alias("acr_date"))
    chol = latest(ctx.coded(["CHOL"]).filter(F.col("result_value").between(0.5, 20)
                                            & (F.col("event_date") <= ref)),
                  ["person_id"], [F.col("event_date").desc(), F.col("id").desc()]).select(
        "person_id", F.col("result_value").alias("chol"), F.col("event_date").alias("chol_date"))
    bp = latest(blood_pressure_frame(ctx).filter(~F.col("is_home")
                                                    & (F.col("reading_time") <= end_of_day(as_of))),
                ["person_id"], [F.col("reading_time").desc()], k=2, rank_col="_rn")
    bp = bp.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_and((F.col("systolic") >= 140) | (F.col("diastolic") >= 90)).alias("_both_high"),
        F.max(F.to_date("reading_time")).alias("bp_date"))
    ckd2 = ckd_case_finding(ctx, as_of=as_of).select(
        "person_id", F.col("latest_date").alias("egfr_date"), F.lit(True).alias("two_low_egfr"))
    wide = (alive.join(ever, "person_id", "left").join(classes, "person_id", "left")
            .join(inhalers, "person_id", "left").join(hb, "person_id", "left")
            .join(acr, "person_id", "left").join(chol, "person_id", "left")
            .join(bp, "person_id", "left").join(ckd2, "person_id", "left"))

    def no(flag: str) -> Column:
        return ~F.coalesce(F.col(flag), F.lit(False))

    indicators = {
        "af_anticoagulant_without_diagnosis": (F.col("anticoag").isNotNull() & no("af"), "anticoag"),
        "ckd_low_egfr_without_diagnosis": (F.coalesce("two_low_egfr", F.lit(False)), "egfr_date"),
        "ckd_raised_acr_without_diagnosis": ((F.col("acr") >= 3) & no("kidney")
                                             & (F.col("age") >= 18), "acr_date"),
        "cvd_high_cholesterol_without_statin": ((F.col("chol") >= 7.5) & F.col("statin").isNull()
                                                & no("cvd"), "chol_date"),
        "diabetes_raised_hba1c_without_diagnosis": ((F.col("hba1c") >= 48) & no("diabetes"),
                                                    "hba1c_date"),
        "hypertension_raised_bp_without_diagnosis": ((F.col("_n") == 2) & F.col("_both_high")
                                                     & no("hyp") & (F.col("age") >= 18), "bp_date"),
        "hf_glycoside_without_diagnosis": (F.col("glycoside").isNotNull() & no("hf") & no("af"),
                                           "glycoside"),
        "child_asthma_inhalers_without_diagnosis": (F.col("age").between(5, 17)
                                                    & (F.col("inhaler_issues") >= 2) & no("asthma"),
                                                    "inhaler_date"),
    }
    hits = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("indicator"),
                                                         F.col(d).alias("evidence_date")))
        for name, (cond, d) in indicators.items()]))
    return (wide.select("person_id", "age", F.explode(hits).alias("x"))
            .select("person_id", "x.indicator", "age", "x.evidence_date"))


FEATURE_LOOKBACK_MONTHS = 12
ADMISSION_CAP = 5


def admission_risk_features(spark, base=None, as_of: str = AS_OF,
                            admission_cap: int = ADMISSION_CAP) -> DataFrame:
    """One row of admission-risk model inputs per active adult.

    Active adults are people listed with a practice on ``as_of`` aged 18 or
    over.  Inputs: register flags and their count; orders per drug class in
    the last 12 months; admissions and emergency admissions in the last 12
    months, in full and capped at ``admission_cap`` as the model expects; lab and reading
    flags from the latest values of the last 15 months.
    """
    from registrum.plans.identity import golden_demographics, person_practice
    from registrum.plans.medications import DRUG_CLASS_BNF_PREFIXES
    from registrum.plans.registers import MATRIX_FLAGS, register_flags

    ctx = as_context(spark, base)
    ref = lit_date(as_of)
    classes = {**DRUG_CLASS_BNF_PREFIXES, **EXTRA_DRUG_CLASS_BNF_PREFIXES}
    demo = golden_demographics(ctx, as_of=as_of).select("person_id", "gender", "age")
    people = person_practice(ctx, as_of).join(demo, "person_id").filter(F.col("age") >= 18)
    names = sorted(classes)
    orders = (class_orders(ctx, as_of, FEATURE_LOOKBACK_MONTHS, classes)
              .groupBy("person_id").pivot("drug_class", names).agg(F.count(F.lit(1))))
    spells = ctx.person_spells.filter(F.col("start_date").between(
        months_back(as_of, FEATURE_LOOKBACK_MONTHS), ref))
    adm = spells.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("_adm"),
        F.count_if(F.coalesce(F.col("spell_admission_method").startswith("2"), F.lit(False)))
        .alias("_emerg"))
    labs = latest_readings(ctx, as_of)
    out = (people.join(register_flags(ctx, as_of), "person_id", "left")
           .join(orders, "person_id", "left").join(adm, "person_id", "left")
           .join(labs, "person_id", "left"))
    flags = [F.coalesce(F.col(n), F.lit(False)).alias(f"has_{n}") for n in MATRIX_FLAGS]
    n_cond = sum(F.coalesce(F.col(n), F.lit(False)).cast("int") for n in MATRIX_FLAGS)
    cap = F.lit(admission_cap).cast("long")
    return out.select(
        "person_id", "practice_code", "age", "gender", *flags,
        n_cond.cast("int").alias("n_conditions"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(f"orders_{n}") for n in names],
        F.coalesce(F.col("_adm"), F.lit(0)).alias("admissions_12m"),
        F.coalesce(F.col("_emerg"), F.lit(0)).alias("emergency_12m"),
        F.least(F.coalesce(F.col("_adm"), F.lit(0)), cap).alias("admissions_12m_capped"),
        F.least(F.coalesce(F.col("_emerg"), F.lit(0)), cap).alias("emergency_12m_capped"),
        F.coalesce(F.col("hba1c") > 58, F.lit(False)).alias("hba1c_above_target"),
        F.coalesce(F.col("egfr") < 60, F.lit(False)).alias("egfr_below_60"),
        F.coalesce((F.col("systolic") >= 140) | (F.col("diastolic") >= 90), F.lit(False))
        .alias("bp_raised"),
        F.coalesce(F.col("cholesterol") >= 6.2, F.lit(False)).alias("cholesterol_high"))
