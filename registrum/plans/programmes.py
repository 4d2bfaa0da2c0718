"""Care programmes and cohorts: targets, care processes, screening, vaccination, case finding.

Each job reduces the evidence it needs to one row per person with conditional
aggregates, then evaluates its rules as column expressions; ordered rules are
a single ``when`` chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrum.functions.ages import calendar_year_age
from registrum.functions.dates import end_of_day, lit_date, month_ends, months_back
from registrum.operators.relational import latest
from registrum.operators.rules import Rule, best_rule
from registrum.plans.context import AS_OF, as_context
from registrum.plans.identity import golden_demographics
from registrum.session import job_dir
from registrum.sources import sinks


def _age_year(ctx, as_of: str) -> DataFrame:
    return golden_demographics(ctx, as_of=as_of).select(
        "person_id", calendar_year_age(F.col("birth_year"), as_of).alias("age_year"))


# --------------------------------------------------------------------------- blood pressure


def latest_bp(ctx, as_of: str = AS_OF) -> DataFrame:
    from registrum.plans.measurements import blood_pressure_frame

    bp = blood_pressure_frame(ctx).filter(F.col("reading_time") <= end_of_day(as_of))
    return latest(bp, ["person_id"], [F.col("reading_time").desc()])


# Blood-pressure targets by group, first matching rule by priority: people with type 2
# diabetes 140/90, aged 80 or over 150/90, everyone else 140/90.  Home readings
# are held to targets 5 lower on both sides.
BP_TARGET_RULES = (
    Rule(1, "coalesce(_t2, FALSE)", {"systolic": 140, "diastolic": 90}),
    Rule(2, "age_year >= 80", {"systolic": 150, "diastolic": 90}),
    Rule(3, "TRUE", {"systolic": 140, "diastolic": 90}),
)
HOME_READING_OFFSET = 5


def bp_control(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Whether each hypertensive person's latest reading is below their target.

    Target by first matching group: type 2 diabetes 140/90, age 80+ 150/90,
    else 140/90; home readings 5 lower on both sides.  Controlled means both
    sides strictly below target.
    """
    from registrum.plans.registers import UNRESOLVED_REGISTERS, diabetes_register, unresolved_registers

    ctx = as_context(spark, base)
    only = tuple(s for s in UNRESOLVED_REGISTERS if s.name == "hyp")
    hyp = unresolved_registers(ctx, as_of=as_of, specs=only).filter("on_register").select("person_id")
    t2 = diabetes_register(ctx, as_of=as_of).filter(
        F.col("on_register") & (F.col("diabetes_type") == "type2")).select(
        "person_id", F.lit(True).alias("_t2"))
    bp = latest_bp(ctx, as_of)
    x = hyp.join(bp, "person_id", "left").join(t2, "person_id", "left") \
        .join(_age_year(ctx, as_of), "person_id", "left")
    target = best_rule(BP_TARGET_RULES)
    home = F.when(F.coalesce(F.col("is_home"), F.lit(False)), HOME_READING_OFFSET).otherwise(0)
    x = x.withColumn("_target", target).withColumns({
        "target_systolic": (F.col("_target.systolic") - home).cast("int"),
        "target_diastolic": (F.col("_target.diastolic") - home).cast("int")})
    controlled = (F.col("systolic") < F.col("target_systolic")) & \
                 (F.col("diastolic") < F.col("target_diastolic"))
    reading_date = F.to_date("reading_time")
    return x.select("person_id", "systolic", "diastolic", reading_date.alias("reading_date"),
                    "target_systolic", "target_diastolic",
                    F.coalesce(controlled, F.lit(False)).alias("controlled"),
                    F.coalesce(reading_date >= months_back(as_of, 12), F.lit(False)).alias("recent"))


# --------------------------------------------------------------------------- diabetes care


CARE_PROCESSES = (
    ("hba1c", ("HBA1C_IFCC", "HBA1C_DCCT")),
    ("bp", ("SYS_BP", "SYS_BP_HOME")),
    ("cholesterol", ("CHOL",)),
    ("egfr", ("EGFR",)),
    ("acr", ("ACR",)),
    ("bmi", ("BMI_VAL",)),
    ("smoking", ("SMOK_CURR", "SMOK_EX", "SMOK_NEVER")),
)


def _process_of(cluster: Column) -> Column:
    pairs = [x for name, cls in CARE_PROCESSES for c in cls for x in (F.lit(c), F.lit(name))]
    return F.create_map(*pairs)[cluster]


def _missing_list(done_cols: list[str]) -> Column:
    names = F.array(*[F.when(~F.col(c), F.lit(c)) for c in done_cols])
    return F.filter(names, lambda n: n.isNotNull())


def diabetes_care_processes(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Care processes done in the last 12 months for people on the diabetes register."""
    from registrum.plans.registers import diabetes_register

    ctx = as_context(spark, base)
    reg = diabetes_register(ctx, as_of=as_of).filter("on_register").select("person_id")
    clusters = [c for _, cls in CARE_PROCESSES for c in cls]
    ev = ctx.coded(clusters).filter(F.col("event_date").between(months_back(as_of, 12),
                                                                lit_date(as_of)))
    done = ev.groupBy("person_id").agg(
        *[F.bool_or(_process_of(F.col("cluster_id")) == name).alias(name)
          for name, _ in CARE_PROCESSES])
    names = [n for n, _ in CARE_PROCESSES]
    x = reg.join(done, "person_id", "left").select(
        "person_id", *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names])
    return x.withColumns({"n_done": sum(F.col(n).cast("int") for n in names).cast("int"),
                          "missing": _missing_list(names)})


def care_process_monthly_series(spark, base=None, first_end: str = "2025-03-31",
                                last_end: str = "2026-02-28") -> DataFrame:
    """Diabetes care-process count per register person at each month end.

    Register membership and the processes are evaluated for all month ends in
    one pass: each event expands only to the (at most twelve) month ends it
    can affect, then one aggregate per (person, month end).
    """
    ctx = as_context(spark, base)
    ends = month_ends(first_end, last_end)
    ends_arr = F.array(*[lit_date(e) for e in ends])
    roles = {"DIAB_DX": "dx", "DIAB_RES": "res"}
    diab = ctx.coded(list(roles))
    diab = diab.select("person_id", "cluster_id", "clinical_ts",
                       F.explode(F.filter(ends_arr, lambda e: F.col("clinical_ts")
                                          < F.date_add(e, 1).cast("timestamp_ntz")))
                       .alias("month_end"))
    state = diab.groupBy("person_id", "month_end").agg(
        F.max(F.when(F.col("cluster_id") == "DIAB_DX", F.col("clinical_ts"))).alias("dx"),
        F.max(F.when(F.col("cluster_id") == "DIAB_RES", F.col("clinical_ts"))).alias("res"))
    demo = golden_demographics(ctx).select("person_id", "birth_year")
    on = (F.col("dx").isNotNull() & (F.col("res").isNull() | (F.col("dx") > F.col("res")))
          & ((F.year("month_end") - F.col("birth_year")) >= 17))
    reg = state.join(demo, "person_id", "left").filter(F.coalesce(on, F.lit(False))) \
        .select("person_id", "month_end")
    clusters = [c for _, cls in CARE_PROCESSES for c in cls]
    ev = ctx.coded(clusters).select(
        "person_id", _process_of(F.col("cluster_id")).alias("process"),
        F.explode(F.filter(ends_arr, lambda e: (F.col("event_date") <= e)
                           & (F.col("event_date") >= F.add_months(e, -12)))).alias("month_end"))
    done = ev.groupBy("person_id", "month_end").agg(
        F.count_distinct("process").cast("int").alias("n_done"))
    out = reg.join(done, ["person_id", "month_end"], "left")
    return out.select("person_id", "month_end", F.coalesce("n_done", F.lit(0)).alias("n_done"))


def diabetes_triple_target(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Register people meeting HbA1c (<= 58), BP (< 130/80) and cholesterol (< 5) targets."""
    from registrum.plans.measurements import hba1c_standardised
    from registrum.plans.registers import diabetes_register

    ctx = as_context(spark, base)
    ref = lit_date(as_of)
    reg = diabetes_register(ctx, as_of=as_of).filter("on_register").select("person_id")
    h = latest(hba1c_standardised(ctx).filter(F.col("event_date") <= ref), ["person_id"],
               [F.col("event_date").desc(), F.col("id").desc()]).select(
        "person_id", "ifcc", F.col("event_date").alias("h_date"))
    bp = latest_bp(ctx, as_of).select("person_id", "systolic", "diastolic",
                                      F.to_date("reading_time").alias("bp_date"))
    ch = ctx.coded(["CHOL"]).filter(F.col("result_value").between(0.5, 20)
                                    & (F.col("event_date") <= ref))
    ch = latest(ch, ["person_id"], [F.col("event_date").desc(), F.col("id").desc()]).select(
        "person_id", F.col("result_value").alias("chol"), F.col("event_date").alias("c_date"))
    x = reg.join(h, "person_id", "left").join(bp, "person_id", "left").join(ch, "person_id", "left")
    hba1c_ok = F.coalesce(F.col("ifcc") <= 58, F.lit(False))
    bp_ok = F.coalesce((F.col("systolic") < 130) & (F.col("diastolic") < 80), F.lit(False))
    chol_ok = F.coalesce(F.col("chol") < 5, F.lit(False))
    all_present = F.col("h_date").isNotNull() & F.col("bp_date").isNotNull() & \
        F.col("c_date").isNotNull()
    return x.select("person_id", hba1c_ok.alias("hba1c_ok"), bp_ok.alias("bp_ok"),
                    chol_ok.alias("chol_ok"), (hba1c_ok & bp_ok & chol_ok).alias("all_three"),
                    F.when(all_present, F.least("h_date", "bp_date", "c_date")).alias("oldest_date"))


# --------------------------------------------------------------------------- screening and checks


def cervical_screening_status(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Screening status and due date for women aged 25-64."""
    ctx = as_context(spark, base)
    ref = lit_date(as_of)
    women = golden_demographics(ctx, as_of=as_of).filter(
        (F.col("gender") == "F") & ~F.col("is_deceased") & F.col("age").between(25, 64)) \
        .select("person_id", "age")
    ev = ctx.coded(["CERV_SCR", "CERV_UNS"]).filter(F.col("event_date") <= ref)
    last = ev.groupBy("person_id").agg(
        F.max(F.when(F.col("cluster_id") == "CERV_SCR", F.col("event_date"))).alias("last_screen_date"),
        F.max(F.when(F.col("cluster_id") == "CERV_UNS", F.col("event_date"))).alias("_uns"))
    x = women.join(last, "person_id", "left")
    interval = F.when(F.col("age") <= 49, 1277).otherwise(2007)
    s = F.col("last_screen_date")
    status = (F.when(F.col("_uns").isNotNull() & (s.isNull() | (F.col("_uns") >= s)), "unsuitable")
              .when(s.isNull(), "never_screened")
              .when(F.datediff(ref, s) <= interval, "up_to_date").otherwise("overdue"))
    return x.select("person_id", "age", "last_screen_date",
                    F.date_add(s, interval).alias("due_date"), status.alias("status"))


HEALTH_CHECK_EXCLUSIONS = ("diab", "hyp", "ckd", "af", "hf", "chd", "stroke")


def health_check_due(spark, base=None, as_of: str = AS_OF, lookback_days: int = 1825) -> DataFrame:
    """People aged 40-74 on no excluding register without a check in five years."""
    from registrum.plans.registers import register_flags

    ctx = as_context(spark, base)
    ref = lit_date(as_of)
    people = golden_demographics(ctx, as_of=as_of).filter(
        ~F.col("is_deceased") & F.col("age").between(40, 74)).select("person_id", "age")
    cm = register_flags(ctx, as_of)
    excluded = F.lit(False)
    for c in HEALTH_CHECK_EXCLUSIONS:
        excluded = excluded | F.col(c)
    people = people.join(cm.filter(excluded).select("person_id"), "person_id", "left_anti")
    chk = ctx.coded(["HLTH_CHK"]).filter(F.col("event_date") <= ref).groupBy("person_id").agg(
        F.max("event_date").alias("last_check_date"))
    x = people.join(chk, "person_id", "left")
    recent = F.col("last_check_date") >= F.date_sub(ref, lookback_days)
    return x.filter(~F.coalesce(recent, F.lit(False))).select("person_id", "age", "last_check_date")


# --------------------------------------------------------------------------- vaccination

FLU_SEASON = ("2025-09-01", "2026-03-31")
FLU_CONDITIONS = ("diab", "ckd", "chd", "hf", "ast", "stroke")


def flu_uptake(spark, base=None, season: tuple[str, str] = FLU_SEASON) -> DataFrame:
    """Flu vaccination outcome this season for everyone eligible by age or condition."""
    from registrum.plans.registers import register_flags

    ctx = as_context(spark, base)
    start, end = season
    demo = golden_demographics(ctx, as_of=end).filter(~F.col("is_deceased")).select(
        "person_id", calendar_year_age(F.col("birth_year"), end).alias("age_year"))
    cm = register_flags(ctx, end)
    any_cond = F.lit(False)
    for c in FLU_CONDITIONS:
        any_cond = any_cond | F.col(c)
    elig = demo.join(cm.select("person_id", any_cond.alias("_cond")), "person_id", "left") \
        .filter((F.col("age_year") >= 65) | F.coalesce("_cond", F.lit(False))) \
        .select("person_id", F.lit(True).alias("eligible"))
    ev = ctx.coded(["FLU_GIVEN", "FLU_DECL"]).filter(
        F.col("event_date").between(lit_date(start), lit_date(end)))
    given = ev.groupBy("person_id").agg(
        F.min(F.when(F.col("cluster_id") == "FLU_GIVEN", F.col("event_date"))).alias("vaccination_date"),
        F.bool_or(F.col("cluster_id") == "FLU_DECL").alias("_declined"))
    x = elig.join(given, "person_id", "full")
    outcome = (F.when(F.col("vaccination_date").isNotNull(), "vaccinated")
               .when(F.coalesce("_declined", F.lit(False)), "declined").otherwise("no_record"))
    x = x.select("person_id", F.coalesce("eligible", F.lit(False)).alias("eligible"),
                 outcome.alias("outcome"), "vaccination_date")
    return x.filter(F.col("eligible") | (F.col("outcome") == "vaccinated"))


# Flu campaign parameters: one row per campaign (dates and the age reference date).
FLU_CAMPAIGNS = (
    {"campaign": "flu_2025_26", "start": "2025-09-01", "end": "2026-03-31",
     "age_reference": "2026-03-31", "preschool_born_from": "2021-09-01",
     "preschool_born_to": "2023-08-31", "school_born_from": "2009-09-01",
     "school_born_to": "2021-08-31", "pregnancy_lookback_start": "2025-06-01"},
)


def flu_eligibility(spark, base=None, campaigns=FLU_CAMPAIGNS) -> DataFrame:
    """One row per campaign, person and risk group for flu vaccination.

    Groups: age 65+, pre-school and school-age children by birth range,
    registers (diabetes, CKD, CHD, heart failure, asthma, stroke), pregnancy in
    the campaign window with no later delivery, and severe obesity (BMI >= 40
    in adults); these rules are columns over one row per person.  Groups by
    residence, care role, immunosuppression and further conditions come from a
    table of cohort rules.
    """
    from registrum.plans.eligibility import flu_groups
    from registrum.plans.registers import register_flags
    from registrum.plans.measurements import derived_bmi

    ctx = as_context(spark, base)
    parts = []
    for camp in campaigns:
        ref = camp["age_reference"]
        demo = golden_demographics(ctx, as_of=ref).filter(~F.col("is_deceased"))
        cm = register_flags(ctx, ref)
        preg = ctx.coded(["PREG", "DELIV"]).filter(
            F.col("event_date").between(lit_date(camp["pregnancy_lookback_start"]), lit_date(camp["end"])))
        preg = preg.groupBy("person_id").agg(
            F.max(F.when(F.col("cluster_id") == "PREG", F.col("event_date"))).alias("_preg"),
            F.max(F.when(F.col("cluster_id") == "DELIV", F.col("event_date"))).alias("_deliv"))
        bmi = latest(derived_bmi(ctx).filter(F.col("event_date") <= lit_date(ref)), ["person_id"],
                     [F.col("event_date").desc()]).select("person_id", "bmi")
        x = (demo.join(cm, "person_id", "left").join(preg, "person_id", "left")
             .join(bmi, "person_id", "left"))
        birth = F.make_date(F.col("birth_year"), F.coalesce("birth_month", F.lit(1)), F.lit(1))
        age_y = calendar_year_age(F.col("birth_year"), ref)
        rules = {
            "age_65_plus": age_y >= 65,
            "preschool": birth.between(lit_date(camp["preschool_born_from"]),
                                       lit_date(camp["preschool_born_to"])),
            "school_age": birth.between(lit_date(camp["school_born_from"]),
                                        lit_date(camp["school_born_to"])),
            "diabetes": F.col("diab"), "chronic_kidney": F.col("ckd"),
            "chronic_heart": F.col("chd") | F.col("hf"), "asthma": F.col("ast"),
            "neurological": F.col("stroke"),
            "pregnancy": (F.coalesce("gender", F.lit("")) != "M") & (age_y >= 12) & F.col("_preg").isNotNull()
            & (F.col("_deliv").isNull() | (F.col("_preg") > F.col("_deliv"))),
            "severe_obesity": (age_y >= 18) & (F.col("bmi") >= 40),
        }
        groups = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                    for n, c in rules.items()]), lambda g: g.isNotNull())
        parts.append(x.select(F.lit(camp["campaign"]).alias("campaign"), "person_id",
                              F.explode(groups).alias("risk_group")))
        parts.append(flu_groups(ctx, camp["campaign"], camp["end"]).select(
            F.col("campaign_id").alias("campaign"), "person_id", F.col("cohort").alias("risk_group")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- kidney case finding


def ckd_case_finding(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Adults with no kidney diagnosis whose last two eGFR readings are both below 60."""
    from registrum.plans.measurements import valid_egfr

    ctx = as_context(spark, base)
    ref = lit_date(as_of)
    people = golden_demographics(ctx, as_of=as_of).filter(
        ~F.col("is_deceased") & (F.col("age") >= 17)).select("person_id")
    dx = ctx.coded(["CKD_DX", "CKD_12"]).select("person_id").distinct()
    eg = latest(valid_egfr(ctx).filter(F.col("event_date") <= ref), ["person_id"],
                [F.col("event_date").desc(), F.col("id").desc()], k=2, rank_col="_rn")
    two = eg.groupBy("person_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("result_value"))).alias("latest_egfr"),
        F.max(F.when(F.col("_rn") == 2, F.col("result_value"))).alias("previous_egfr"),
        F.max(F.when(F.col("_rn") == 1, F.col("event_date"))).alias("latest_date"))
    two = two.filter((F.col("latest_egfr") < 60) & (F.col("previous_egfr") < 60))
    return people.join(dx, "person_id", "left_anti").join(two, "person_id")


# --------------------------------------------------------------------------- consent


def opted_out(consent: DataFrame) -> DataFrame:
    """People whose latest consent event is a dissent.

    The latest event by (event date, recorded date) decides; a dissent wins a
    tie.
    """
    is_dissent = F.col("cluster_id") == "OPT_DISSENT"
    last = latest(consent, ["person_id"], [F.col("event_date").desc(), F.col("date_recorded").desc(),
                                           is_dissent.desc()])
    return last.filter(is_dissent).select("person_id")


def apply_opt_out(spark, base=None, out_dir: str | None = None) -> DataFrame:
    """People who have not opted out; the removed count is appended to the run log."""
    ctx = as_context(spark, base)
    pop = ctx.t.patient_person.select("person_id").distinct()
    # The opted-out set is counted for the run log and then used for the result;
    # it is written once (it holds only people with a dissent) so the events
    # behind it are not read twice.
    out = out_dir or job_dir(ctx.spark, "apply_opt_out")
    opted_out(ctx.coded(["OPT_DISSENT", "OPT_WITHDRAW"])).write.mode("overwrite").parquet(f"{out}/opted_out")
    dissent = ctx.spark.read.parquet(f"{out}/opted_out")
    kept = pop.join(dissent, "person_id", "left_anti")
    removed = pop.join(dissent, "person_id", "left_semi")
    n_removed = removed.count()
    sinks.append_run_log(ctx.spark, f"{out}/run_log", 1, {"opt_out_removed": (n_removed, 0)})
    return kept
