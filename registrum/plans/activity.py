"""Activity, cost and access: GP appointments, inpatient spells, waiting lists.

Appointments and spells are classified with column expressions; monthly
figures come from one ``groupBy`` each.  Spells are spread over months by
exploding each spell only into the months it spans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrum.definitions.reference_values import (COST_PER_MINUTE_GBP, ESP_2013,
                                                     GDP_DEFLATOR, UNIT_COST_BASE_FISCAL_YEAR)
from registrum.functions.codes import clean_icd10, clean_procedure
from registrum.functions.dates import (fiscal_year_start, lit_date, month_start,
                                       week_ending_sunday)
from registrum.operators.intervals import apportion_by_month
from registrum.operators.metrics import Derived, Dimension, SemanticModel, metrics
from registrum.operators.relational import latest
from registrum.plans.attribution import attendances
from registrum.plans.context import AS_OF, as_context

# --------------------------------------------------------------------------- appointments


def appointment_mode(col: Column) -> Column:
    m = F.lower(F.trim(col))
    return (F.when(m == "face to face", "face_to_face").when(m == "telephone", "telephone")
            .when(m.isin("video conference", "online"), "remote")
            .when(m == "home visit", "home").otherwise("unknown"))


def appointment_outcome(col: Column) -> Column:
    s = F.lower(F.trim(col))
    return (F.when(s.isin("finished", "arrived"), "attended").when(s == "did not attend", "dna")
            .when(s.startswith("cancelled"), "cancelled").otherwise("booked"))


def usable_duration(planned: Column, actual: Column, default: int = 10, cap: int = 60) -> Column:
    """Actual when shorter than planned, else planned, else actual, else ``default``; capped."""
    d = (F.when((actual > 0) & (actual < planned), actual).when(planned > 0, planned)
         .when(actual > 0, actual).otherwise(F.lit(default)))
    return F.least(d, F.lit(cap)).cast("int")


def clean_appointments(spark, base=None) -> DataFrame:
    """Live GP appointments classified by mode and outcome, admin removed, duration fixed."""
    ctx = as_context(spark, base)
    a = ctx.live_appointments.filter(
        F.coalesce(F.col("practitioner_role_group"), F.lit("")) != "Administrative")
    outcome = appointment_outcome(F.col("appointment_status_code"))
    return a.select(
        "id", "person_id", "organisation_code", "start_date",
        appointment_mode(F.col("contact_mode_source_code")).alias("mode"),
        outcome.alias("outcome"),
        F.when(outcome == "attended", usable_duration(F.col("planned_duration"),
                                                      F.col("actual_duration"))).alias("duration"),
        F.datediff(F.to_date("start_date"), F.to_date("date_time_booked")).alias("lead_days"),
        F.col("practitioner_role_group").alias("role"))


def _rate_table(spark) -> DataFrame:
    rows = [(r, float(c)) for r, c in COST_PER_MINUTE_GBP.items()]
    return spark.createDataFrame(rows, "role string, cost_per_minute double")


def _deflator_table(spark) -> DataFrame:
    return spark.createDataFrame([(y, float(v)) for y, v in GDP_DEFLATOR.items()],
                                 "fiscal_year int, deflator double")


def appointment_costs(spark, base=None, base_year: int = UNIT_COST_BASE_FISCAL_YEAR) -> DataFrame:
    """Staff cost of attended and missed appointments per practice and month.

    Cost = minutes x role rate.  ``*_cost_gbp`` are at the constant prices of
    ``base_year``, so months compare; ``*_cost_then_gbp`` are at the prices of
    the appointment's own fiscal year, by the ratio of GDP deflators.  Missed
    appointments are costed at their planned length.  The rate and deflator
    tables are fixed published lists joined by broadcast.
    """
    ctx = as_context(spark, base)
    sp = ctx.spark
    appts = clean_appointments(ctx).filter(F.col("outcome").isin("attended", "dna"))
    live = ctx.live_appointments.select("id", "planned_duration")
    appts = appts.join(live, "id")
    minutes = F.when(F.col("outcome") == "attended", F.col("duration")) \
        .otherwise(F.greatest(F.col("planned_duration"), F.lit(0)))
    base_defl = GDP_DEFLATOR[base_year]
    x = (appts.withColumn("minutes", minutes)
         .withColumn("fiscal_year", fiscal_year_start(F.col("start_date")).cast("int"))
         .join(F.broadcast(_rate_table(sp)), "role", "left")
         .join(F.broadcast(_deflator_table(sp)), "fiscal_year", "left"))
    listed = F.col("minutes") * F.col("cost_per_minute")  # prices of the year the rates were published for
    x = x.withColumns({
        "cost": listed * (base_defl / GDP_DEFLATOR[UNIT_COST_BASE_FISCAL_YEAR]),
        "cost_then": listed * (F.col("deflator") / F.lit(GDP_DEFLATOR[UNIT_COST_BASE_FISCAL_YEAR]))})
    return x.groupBy("organisation_code", month_start(F.col("start_date")).alias("month_start")).agg(
        F.count_if(F.col("outcome") == "attended").alias("attended"),
        F.count_if(F.col("outcome") == "dna").alias("dna"),
        F.sum(F.when(F.col("outcome") == "attended", F.col("minutes"))).alias("attended_minutes"),
        F.round(F.sum(F.when(F.col("outcome") == "attended", F.col("cost"))), 2)
        .alias("attended_cost_gbp"),
        F.round(F.sum(F.when(F.col("outcome") == "dna", F.col("cost"))), 2).alias("dna_cost_gbp"),
        F.round(F.sum(F.when(F.col("outcome") == "attended", F.col("cost_then"))), 2)
        .alias("attended_cost_then_gbp"),
        F.round(F.sum(F.when(F.col("outcome") == "dna", F.col("cost_then"))), 2).alias("dna_cost_then_gbp"),
        F.count_if(F.col("cost_per_minute").isNull()).alias("uncosted"))


def gp_access_kpis(spark, base=None) -> DataFrame:
    """Monthly access measures per practice with two named missed-appointment rates."""
    ctx = as_context(spark, base)
    c = clean_appointments(ctx).withColumn("month_start", month_start(F.col("start_date")))
    ad = F.col("outcome").isin("attended", "dna")
    lead = F.col("lead_days")
    agg = c.groupBy("organisation_code", "month_start").agg(
        F.count_if(ad).alias("appointments"),
        F.count_if(F.col("outcome") == "dna").alias("dna"),
        F.count(F.lit(1)).alias("_all"),
        F.count_if(ad & (lead == 0)).alias("_same_day"),
        F.count_if(ad & lead.isNotNull()).alias("_with_lead"),
        F.count_if(ad & (lead <= 7)).alias("_w7"),
        F.count_if(ad & (lead <= 14)).alias("_w14"),
        F.count_if(ad & (F.col("mode") == "face_to_face")).alias("_f2f"))
    agg = agg.filter(F.col("appointments") > 0)
    n = F.col("appointments")
    return agg.select(
        "organisation_code", "month_start", "appointments", "dna",
        F.try_divide(F.col("dna"), n).alias("dna_rate_attended"),
        F.try_divide(F.col("dna"), F.col("_all")).alias("dna_rate_all"),
        F.try_divide(F.col("_same_day"), n).alias("same_day_share"),
        F.try_divide(F.col("_w7"), F.col("_with_lead")).alias("within_7_share"),
        F.try_divide(F.col("_w14"), F.col("_with_lead")).alias("within_14_share"),
        F.try_divide(F.col("_f2f"), n).alias("face_to_face_share"))


# --------------------------------------------------------------------------- semantic model


def appointment_model(ctx) -> SemanticModel:
    """Measures of GP appointments by practice, year and mode."""
    return SemanticModel(
        rows=clean_appointments(ctx),
        measures={
            "total_appointments": F.count(F.lit(1)),
            "attended": F.count_if(F.col("outcome") == "attended"),
            "dna": F.count_if(F.col("outcome") == "dna"),
            "total_minutes": F.sum("duration").cast("bigint"),
        },
        derived={"kept_or_missed": Derived(("attended", "dna"), lambda attended, dna: attended + dna),
                 "dna_rate": Derived(("dna", "kept_or_missed"), F.try_divide)},
        dimensions={"organisation_code": Dimension("organisation_code"), "mode": Dimension("mode"),
                    "year": Dimension(F.year("start_date"))},
    )


def appointment_metrics(spark, base=None) -> DataFrame:
    """Appointment measures by practice, year and mode."""
    ctx = as_context(spark, base)
    return metrics(appointment_model(ctx), ["total_appointments", "attended", "dna", "total_minutes", "dna_rate"],
                   ["organisation_code", "year", "mode"])


# --------------------------------------------------------------------------- hospital activity


def hospital_codings_long(spark, base=None) -> DataFrame:
    """Inpatient diagnoses and procedures as one cleaned long table."""
    ctx = as_context(spark, base)
    s = ctx.spells
    diag = F.concat(F.array("primary_diagnosis"), F.coalesce("secondary_diagnoses",
                                                             F.array().cast("array<string>")))
    d = s.select("visit_occurrence_id", "sk_patient_id", "start_date",
                 F.posexplode(diag).alias("pos", "raw")) \
        .select("visit_occurrence_id", "sk_patient_id", "start_date", F.lit("ICD10").alias("vocabulary"),
                (F.col("pos") + 1).cast("int").alias("position"), clean_icd10(F.col("raw")).alias("code"))
    p = s.select("visit_occurrence_id", "sk_patient_id", "start_date",
                 F.posexplode("procedure_codes").alias("pos", "raw")) \
        .select("visit_occurrence_id", "sk_patient_id", "start_date", F.lit("OPCS").alias("vocabulary"),
                (F.col("pos") + 1).cast("int").alias("position"),
                clean_procedure(F.col("raw")).alias("code"))
    out = d.unionByName(p).filter(F.col("code").isNotNull())
    return out.select("visit_occurrence_id", "sk_patient_id", "vocabulary", "position", "code",
                      "start_date").distinct()


def special_spell_flags(spells: DataFrame) -> DataFrame:
    """Cancer, dialysis and maternity flags from cleaned diagnoses and specialty."""
    diag = F.transform(F.concat(F.array("primary_diagnosis"),
                                F.coalesce("secondary_diagnoses", F.array().cast("array<string>"))),
                       lambda c: clean_icd10(c))

    def any_prefix(*prefixes):
        return F.exists(diag, lambda c: F.coalesce(
            F.greatest(*[c.startswith(p) for p in prefixes]) if len(prefixes) > 1
            else c.startswith(prefixes[0]), F.lit(False)))

    tfc = F.trim(F.col("treatment_function_code"))
    return spells.select(
        "visit_occurrence_id", "sk_patient_id", "start_date",
        any_prefix("C").alias("is_cancer"),
        (any_prefix("Z49", "Z99.2") | (tfc == "361")).alias("is_dialysis"),
        (any_prefix("O") | tfc.isin("501", "560")).alias("is_maternity"))


def tag_special_spells(spark, base=None) -> DataFrame:
    """Flag inpatient spells as cancer, dialysis or maternity."""
    return special_spell_flags(as_context(spark, base).spells)


def inpatient_months(ctx) -> DataFrame:
    """Each spell spread over the months it spans (NULL or early end = start)."""
    s = ctx.spells.filter(F.col("sk_patient_id").isNotNull())
    s = s.withColumn("_end", F.when(F.col("end_date") >= F.col("start_date"), F.col("end_date"))
                     .otherwise(F.col("start_date")))
    return apportion_by_month(s, "start_date", "_end", "cost")


def inpatient_cost_by_month(spark, base=None) -> DataFrame:
    """Spell cost and bed days spread over months; the spell counted in its first month."""
    ctx = as_context(spark, base)
    m = inpatient_months(ctx)
    return m.groupBy("sk_patient_id", "month_start").agg(
        F.sum("amount_share").alias("cost"),
        F.sum("days_in_month").cast("bigint").alias("bed_days"),
        F.count_if("is_first_month").alias("spells"))


def finished_appointments(ctx) -> DataFrame:
    return ctx.live_appointments.filter((F.col("appointment_status_code") == "Finished")
                                        & F.col("person_id").isNotNull())


def activity_trajectories(spark, base=None, first_month: str = "2024-09-01",
                          n_months: int = 18) -> DataFrame:
    """Zero-filled monthly arrays of GP appointments and admissions per person."""
    ctx = as_context(spark, base)
    start = _dt.date.fromisoformat(first_month)
    months = F.sequence(lit_date(start), F.add_months(lit_date(start), n_months - 1),
                        F.expr("interval 1 month"))
    lo, hi = lit_date(start), F.add_months(lit_date(start), n_months)
    gp = finished_appointments(ctx).select("person_id", month_start(F.to_date("start_date"))
                                           .alias("m")).withColumn("kind", F.lit("gp"))
    adm = ctx.person_spells.select("person_id", month_start(F.col("start_date")).alias("m")) \
        .withColumn("kind", F.lit("adm"))
    ev = gp.unionByName(adm).filter((F.col("m") >= lo) & (F.col("m") < hi))
    per_month = ev.groupBy("person_id", "m").agg(
        F.count_if(F.col("kind") == "gp").alias("g"), F.count_if(F.col("kind") == "adm").alias("a"))
    per_person = per_month.groupBy("person_id").agg(
        F.map_from_entries(F.collect_list(F.struct("m", F.struct("g", "a")))).alias("_mm"))
    return per_person.select(
        "person_id",
        F.transform(months, lambda m: F.coalesce(F.col("_mm")[m]["g"], F.lit(0)).cast("bigint"))
        .alias("gp_appointments"),
        F.transform(months, lambda m: F.coalesce(F.col("_mm")[m]["a"], F.lit(0)).cast("bigint"))
        .alias("admissions"))


def activity_lookback_summary(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Per-person counts of admissions, GP visits and prescriptions over 1, 3 and 12 months."""
    ctx = as_context(spark, base)
    ref = lit_date(as_of)

    def within(d, n):
        return (d > F.add_months(ref, -n)) & (d <= ref)

    adm = ctx.person_spells.select(
        "person_id", F.col("start_date").alias("d"), F.col("visit_occurrence_id").alias("k"),
        F.lit("adm").alias("kind"),
        F.coalesce(F.col("spell_admission_method").startswith("2"), F.lit(False)).alias("emerg"))
    gp = finished_appointments(ctx).select("person_id", F.to_date("start_date").alias("d"),
                                           F.col("id").alias("k"), F.lit("gp").alias("kind"),
                                           F.lit(False).alias("emerg"))
    rx = ctx.staged_orders.select("person_id", F.col("order_date").alias("d"),
                                  F.col("id").alias("k"), F.lit("rx").alias("kind"),
                                  F.lit(False).alias("emerg"))
    ev = adm.unionByName(gp).unionByName(rx).filter(within(F.col("d"), 12))
    kind, d = F.col("kind"), F.col("d")

    # Each key is unique within its kind and person (spells per person, live
    # appointments and staged orders per id), so conditional counts suffice;
    # distinct counts would make Spark copy every row once per measure.
    def n(k, months, extra=None):
        cond = (kind == k) & within(d, months)
        if extra is not None:
            cond = cond & extra
        return F.count_if(cond)

    return ev.groupBy("person_id").agg(
        n("adm", 1).alias("adm_1m"), n("adm", 3).alias("adm_3m"), n("adm", 12).alias("adm_12m"),
        n("adm", 12, F.col("emerg")).alias("emerg_12m"),
        n("gp", 1).alias("gp_1m"), n("gp", 3).alias("gp_3m"), n("gp", 12).alias("gp_12m"),
        n("rx", 3).alias("rx_3m"), n("rx", 12).alias("rx_12m"))


def activity_by_month(spark, base=None) -> DataFrame:
    """Encounters, cost and minutes per person, month and care setting."""
    ctx = as_context(spark, base)
    gp = (clean_appointments(ctx).filter((F.col("outcome") == "attended")
                                         & F.col("person_id").isNotNull())
          .groupBy("person_id", month_start(F.to_date("start_date")).alias("month_start"))
          .agg(F.count(F.lit(1)).alias("encounters"),
               F.sum("duration").cast("bigint").alias("minutes"))
          .withColumns({"setting": F.lit("gp"), "cost": F.lit(0.0)}))
    ip = (inpatient_cost_by_month(ctx).join(ctx.sk_person, "sk_patient_id")
          .groupBy("person_id", "month_start")
          .agg(F.sum("spells").alias("encounters"), F.sum("cost").alias("cost"))
          .withColumns({"setting": F.lit("inpatient"),
                        "minutes": F.lit(None).cast("bigint")}))
    out = gp.unionByName(ip).filter((F.col("encounters") > 0) | (F.col("cost") > 0))
    return out.select("person_id", "month_start", "setting",
                      F.col("encounters").cast("bigint").alias("encounters"),
                      F.col("cost").cast("double").alias("cost"), "minutes")


def encounters(spark, base=None) -> DataFrame:
    """Every encounter in one shape, whatever the care setting.

    One row per person and encounter: GP appointments that took place
    (attended, with the fixed duration in minutes), distinct inpatient
    spells (with the length of stay in days; a missing or earlier end counts
    as a same-day discharge), emergency attendances (with the minutes in the
    department, if known) and kept outpatient appointments.  Columns: person_id, setting, encounter_id,
    provider_code, start_date, end_date, point_of_delivery, duration,
    duration_unit, is_emergency.  Spells reach people through the
    record-person bridge; a spell linked to two people appears for both.
    """
    ctx = as_context(spark, base)
    gp = clean_appointments(ctx).filter((F.col("outcome") == "attended")
                                        & F.col("person_id").isNotNull())
    gp = gp.select("person_id", F.lit("gp").alias("setting"), F.col("id").alias("encounter_id"),
                   F.col("organisation_code").alias("provider_code"),
                   F.to_date("start_date").alias("start_date"),
                   F.to_date("start_date").alias("end_date"),
                   F.concat(F.lit("gp_"), F.col("mode")).alias("point_of_delivery"),
                   F.col("duration").cast("bigint").alias("duration"),
                   F.lit("minutes").alias("duration_unit"), F.lit(False).alias("is_emergency"))
    sp = ctx.person_spells
    end = F.when(F.col("end_date").isNull() | (F.col("end_date") < F.col("start_date")),
                 F.col("start_date")).otherwise(F.col("end_date"))
    emergency = F.coalesce(F.col("spell_admission_method").startswith("2"), F.lit(False))
    stay = F.datediff(end, F.col("start_date"))
    ip = sp.select("person_id", F.lit("inpatient").alias("setting"),
                   F.col("visit_occurrence_id").alias("encounter_id"), "provider_code",
                   "start_date", end.alias("end_date"),
                   F.when(emergency, "non_elective").when(stay == 0, "day_case")
                   .otherwise("elective").alias("point_of_delivery"),
                   stay.cast("bigint").alias("duration"), F.lit("days").alias("duration_unit"),
                   emergency.alias("is_emergency"))
    urgent = F.col("setting") == "emergency"
    seen = attendances(ctx).filter(urgent | F.col("attendance_code").isin("5", "6")).join(ctx.sk_person, "sk_patient_id")
    left = F.to_date("departure_time")
    minutes = F.when(F.col("departure_time") >= F.col("arrival_time"),
                     F.floor(F.timestamp_diff("SECOND", "arrival_time", "departure_time") / 60))
    at = seen.select("person_id", "setting", F.col("attendance_id").alias("encounter_id"), "provider_code",
                     F.col("attendance_date").alias("start_date"),
                     F.when(left > F.col("attendance_date"), left).otherwise(F.col("attendance_date")).alias("end_date"),
                     F.when(urgent, "emergency_department").when(F.col("is_first"), "outpatient_first")
                     .otherwise("outpatient_follow_up").alias("point_of_delivery"),
                     minutes.cast("bigint").alias("duration"), F.lit("minutes").alias("duration_unit"),
                     urgent.alias("is_emergency"))
    return gp.unionByName(ip).unionByName(at)


def rolling_admissions_12m(spark, base=None) -> DataFrame:
    """For each spell, the person's spells in the 12 calendar months up to and including it."""
    ctx = as_context(spark, base)
    s = ctx.spells.filter(F.col("sk_patient_id").isNotNull()).select(
        "visit_occurrence_id", "sk_patient_id", "start_date")
    # Spells are counted per person and day first, so the ordered window sees
    # one row per admission day; the range sum then counts same-day peers too.
    days = s.groupBy("sk_patient_id", "start_date").agg(F.count(F.lit(1)).alias("_n"))
    days = days.withColumn("prior_12m", F.expr(
        "sum(_n) OVER (PARTITION BY sk_patient_id ORDER BY start_date "
        "RANGE BETWEEN INTERVAL 12 MONTHS PRECEDING AND CURRENT ROW)").cast("bigint"))
    return s.join(days.drop("_n"), ["sk_patient_id", "start_date"]).select(
        "visit_occurrence_id", "sk_patient_id", "start_date", "prior_12m")


def cohort_timeline(spark, base=None, as_of: str = AS_OF, register: str = "hf",
                    months: int = 24) -> DataFrame:
    """Two years of GP appointments and inpatient spells for a register cohort."""
    from registrum.plans.registers import UNRESOLVED_REGISTERS, unresolved_registers

    ctx = as_context(spark, base)
    ref = lit_date(as_of)
    only = tuple(s for s in UNRESOLVED_REGISTERS if s.name == register)
    cohort = unresolved_registers(ctx, as_of=as_of, specs=only).filter("on_register").select("person_id").distinct()
    gp = clean_appointments(ctx).filter(F.col("outcome") == "attended").select(
        "person_id", F.lit("gp").alias("setting"), F.col("id").alias("event_id"),
        F.to_date("start_date").alias("event_date"), F.lit(False).alias("excluded_from_summary"))
    flags = special_spell_flags(ctx.spells).select(
        "visit_occurrence_id", (F.col("is_cancer") | F.col("is_dialysis") | F.col("is_maternity"))
        .alias("excluded_from_summary"))
    ip = ctx.person_spells.join(flags, "visit_occurrence_id").select(
        "person_id", F.lit("inpatient").alias("setting"), F.col("visit_occurrence_id").alias("event_id"),
        F.col("start_date").alias("event_date"), "excluded_from_summary")
    ev = gp.unionByName(ip).filter((F.col("event_date") > F.add_months(ref, -months))
                                   & (F.col("event_date") <= ref))
    return ev.join(cohort, "person_id", "left_semi")


def waiting_list_current(spark, base=None) -> DataFrame:
    """Current elective waiting list from the latest weekly submission."""
    ctx = as_context(spark, base)
    wl = ctx.t.waiting_list.withColumn("week_ending", week_ending_sunday(F.col("week_ending_date")))
    current_week = wl.agg(F.max("week_ending").alias("_cw"))  # one row
    cur = latest(wl.join(F.broadcast(current_week), F.col("week_ending") == F.col("_cw")),
                 ["pathway_id", "week_ending"], [F.col("submission_id").desc()])
    multi = (cur.filter(F.col("sk_patient_id").isNotNull())
             .groupBy("sk_patient_id", "treatment_function_code")
             .agg((F.count_distinct("provider_code") > 1).alias("multi_provider")))
    out = cur.join(multi, ["sk_patient_id", "treatment_function_code"], "left")
    return out.select("pathway_id", "sk_patient_id", "provider_code", "treatment_function_code",
                      "week_ending",
                      F.datediff("week_ending", "referral_request_received_date").alias("days_waited"),
                      F.coalesce("multi_provider", F.lit(False)).alias("multi_provider"))


def waiting_list_counts(spark, base=None) -> DataFrame:
    """Open elective pathways per person, per provider and per specialty, for care coordination and capacity.

    Pathways without a pseudonym count for their provider and specialty only.
    """
    levels = {"person": F.col("sk_patient_id").cast("string"), "provider": F.col("provider_code"),
              "specialty": F.col("treatment_function_code")}
    counted = waiting_list_current(spark, base).withColumn("_at", F.explode(F.array(
        *[F.struct(F.lit(name).alias("level"), value.alias("id")) for name, value in levels.items()])))
    return (counted.filter("_at.level <> 'person' or _at.id is not null")
            .groupBy(F.col("_at.level").alias("level"), F.col("_at.id").alias("id"))
            .agg(F.count(F.lit(1)).alias("open_pathways"),
                 F.count_distinct("sk_patient_id").alias("people"),
                 F.count_distinct("provider_code").alias("providers"),
                 F.count_distinct("treatment_function_code").alias("specialties"),
                 F.max("days_waited").alias("longest_wait_days"),
                 F.avg("days_waited").alias("mean_wait_days"),
                 F.bool_or("multi_provider").alias("multi_provider")))


# --------------------------------------------------------------------------- standardised rates


def esp_band(age: Column) -> Column:
    """2013 European Standard Population age band label for an age in years."""
    expr = None
    for lo, hi, _ in ESP_2013:
        label = f"{lo}+" if hi is None else (f"{lo}" if lo == hi else f"{lo}-{hi}")
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def esp_weights(spark) -> DataFrame:
    rows = [((f"{lo}+" if hi is None else (f"{lo}" if lo == hi else f"{lo}-{hi}")), w)
            for lo, hi, w in ESP_2013]
    return spark.createDataFrame(rows, "esp_band string, esp_weight int")


def age_standardised_rate(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Directly age-standardised register rates per 100,000 (2013 European standard).

    rate = 100000 x sum over bands of (cases / population x weight) / sum of
    weights of the bands present.  The population is every living person with
    demographics; cases are register members from the condition matrix.  The
    crude rate is reported alongside.
    """
    from registrum.plans.identity import golden_demographics
    from registrum.plans.registers import MATRIX_FLAGS, register_flags

    ctx = as_context(spark, base)
    pop = golden_demographics(ctx, as_of=as_of).filter(~F.col("is_deceased")) \
        .select("person_id", esp_band(F.col("age")).alias("esp_band")) \
        .filter(F.col("esp_band").isNotNull())
    wide = pop.join(register_flags(ctx, as_of), "person_id", "left")
    long = wide.select("esp_band", F.explode(F.array(*[
        F.struct(F.lit(c).alias("register"), F.coalesce(F.col(c), F.lit(False)).alias("case"))
        for c in MATRIX_FLAGS])).alias("x")).select("esp_band", "x.*")
    per_band = long.groupBy("register", "esp_band").agg(
        F.count(F.lit(1)).alias("population"), F.count_if("case").alias("cases"))
    per_band = per_band.join(F.broadcast(esp_weights(ctx.spark)), "esp_band")
    return per_band.groupBy("register").agg(
        F.sum("cases").alias("cases"), F.sum("population").alias("population"),
        (F.lit(100000.0) * F.sum(F.col("cases") / F.col("population") * F.col("esp_weight"))
         / F.sum("esp_weight")).alias("standardised_rate_per_100k"),
        (F.lit(100000.0) * F.sum("cases") / F.sum("population")).alias("crude_rate_per_100k"))
