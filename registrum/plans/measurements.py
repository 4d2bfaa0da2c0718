"""Measurements and coded statuses: blood pressure, BMI, labs, smoking, ethnicity.

Each job reads the live events once through the cluster match, validates
values against plausible ranges and derives flags as column expressions.
"Latest" always has a total order (date, then greatest id).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrum.functions.ages import age_from_birth_month
from registrum.functions.dates import lit_date
from registrum.operators import terminology
from registrum.operators.incremental import VersionedTable
from registrum.operators.intervals import asof_join
from registrum.operators.relational import latest
from registrum.plans.context import AS_OF, as_context
from registrum.plans.identity import golden_demographics
from registrum.session import job_dir
from registrum.sources import staging

SYSTOLIC = ("SYS_BP", "SYS_BP_HOME")
DIASTOLIC = ("DIA_BP", "DIA_BP_HOME")
HOME_BP = ("SYS_BP_HOME", "DIA_BP_HOME")
BP_CLUSTERS = SYSTOLIC + DIASTOLIC


def _latest_by_date(df: DataFrame, by=("person_id",)) -> DataFrame:
    return latest(df, list(by), [F.col("event_date").desc(), F.col("id").desc()])


def bp_groups(ctx) -> DataFrame:
    """Blood-pressure events grouped by person and exact clinical timestamp."""
    return ctx.coded(list(BP_CLUSTERS))


def pair_blood_pressure(bp_events: DataFrame) -> DataFrame:
    """One reading per person and instant from separate systolic and diastolic rows.

    Values strictly between 20 and 350 count; each side is the maximum of its
    values at the instant.  Both sides are required, with systolic >= 40 and
    diastolic <= 200.  High is 140/90, or 135/85 for home readings.
    """
    ev = bp_events.filter((F.col("result_value") > 20) & (F.col("result_value") < 350)
                          & F.col("clinical_date").isNotNull())
    is_sys = F.col("cluster_id").isin(*SYSTOLIC)
    is_dia = F.col("cluster_id").isin(*DIASTOLIC)
    g = ev.groupBy("person_id", F.col("clinical_effective_date").alias("reading_time")).agg(
        F.max(F.when(is_sys, F.col("result_value"))).alias("systolic"),
        F.max(F.when(is_dia, F.col("result_value"))).alias("diastolic"),
        F.bool_or(F.col("cluster_id").isin(*HOME_BP)).alias("is_home"))
    g = g.filter(F.col("systolic").isNotNull() & F.col("diastolic").isNotNull()
                 & (F.col("systolic") >= 40) & (F.col("diastolic") <= 200))
    high = F.when(F.col("is_home"), (F.col("systolic") >= 135) | (F.col("diastolic") >= 85)) \
        .otherwise((F.col("systolic") >= 140) | (F.col("diastolic") >= 90))
    return g.withColumn("is_high", high)


def blood_pressure_frame(spark, base=None) -> DataFrame:
    """Paired blood-pressure readings per person and instant, computed from all events."""
    ctx = as_context(spark, base)
    return ctx.memo("blood_pressure_readings", lambda: pair_blood_pressure(bp_groups(ctx)))


def merge_blood_pressure_readings(table: VersionedTable, observation: DataFrame,
                                  codeset: DataFrame, upper_bound=None) -> dict:
    """One incremental run of the stored readings table, merged by person and reading time.

    The first run stores every reading.  A later run finds the events loaded
    at or after the stored cursor, takes every (person, instant) any version
    of those events ever had, recomputes the readings of just those instants
    from the live events that touch them, and replaces them in the table; an
    instant that no longer forms a valid reading drops out.  ``upper_bound``
    (exclusive, on load time) limits what the run sees.  Re-running merges
    the same rows again and gives the same table.
    """
    load = F.col("lds_start_date_time")
    raw = observation if upper_bound is None else observation.filter(load < F.lit(upper_bound))
    newest = raw.agg(F.max(load)).first()[0]
    last = table.latest_commit()
    if last is None or last["cursor"] is None:
        events = terminology.coded_events(staging.live_observations_full(raw), codeset,
                                          list(BP_CLUSTERS))
        return table.commit(pair_blood_pressure(events), cursor=newest)
    cursor = _dt.datetime.fromisoformat(last["cursor"])
    changed = raw.filter(load >= F.lit(cursor)).select("id").distinct()
    keys = ["person_id", "clinical_effective_date"]
    touched = (raw.join(changed, "id", "left_semi")
               .filter(F.col("person_id").isNotNull() & F.col("clinical_effective_date").isNotNull())
               .select(*keys).distinct())
    ids = raw.join(touched, keys, "left_semi").select("id").distinct()
    events = terminology.coded_events(
        staging.live_observations_full(raw.join(ids, "id", "left_semi")), codeset,
        list(BP_CLUSTERS)).join(touched, keys, "left_semi")
    touched_readings = touched.withColumnRenamed("clinical_effective_date", "reading_time")
    kept = table.read().join(touched_readings, ["person_id", "reading_time"], "left_anti")
    return table.commit(kept.unionByName(pair_blood_pressure(events)), cursor=newest)


def blood_pressure_readings(spark, base=None, out_dir: str | None = None,
                            first_cutoff: str = "2026-01-01") -> DataFrame:
    """The stored blood-pressure readings table, kept current by incremental merges.

    Run 1 stores the readings from rows loaded before ``first_cutoff``; run 2
    merges everything loaded since.  Returns the stored table.
    """
    ctx = as_context(spark, base)
    out = out_dir or job_dir(ctx.spark, "blood_pressure_readings")
    table = VersionedTable(ctx.spark, f"{out}/readings")
    merge_blood_pressure_readings(table, ctx.t.observation, ctx.t.codeset,
                                  upper_bound=_dt.datetime.fromisoformat(first_cutoff))
    merge_blood_pressure_readings(table, ctx.t.observation, ctx.t.codeset)
    return table.read()


BMI_BANDS = ((18.5, "underweight"), (25, "healthy"), (30, "overweight"), (35, "obese_1"),
             (40, "obese_2"))


def bmi_band(bmi):
    expr = None
    for cut, name in BMI_BANDS:
        expr = F.when(bmi < cut, name) if expr is None else expr.when(bmi < cut, name)
    return expr.otherwise("obese_3")


def derived_bmi(spark, base=None) -> DataFrame:
    """Adult BMI per person and date: recorded, or weight over the latest prior height.

    Heights are matched with an as-of join (one shuffle on person, no pairing
    of every weight with every height).
    """
    ctx = as_context(spark, base)
    return ctx.memo("derived_bmi", lambda: _derived_bmi(ctx))


def _derived_bmi(ctx) -> DataFrame:
    ev = ctx.coded(["BMI_VAL", "WEIGHT", "HEIGHT"])
    demo = golden_demographics(ctx).select("person_id", "birth_year", "birth_month")
    recorded = (ev.filter((F.col("cluster_id") == "BMI_VAL") & F.col("result_value").isNotNull())
                .groupBy("person_id", "event_date").agg(F.max("result_value").alias("bmi"))
                .withColumn("is_derived", F.lit(False)))
    # Readings are folded to one per person and day before the as-of match: the
    # day's heaviest weight gives its highest BMI, and the day's last height
    # (greatest id) is the one an as-of match would take.  The ordered window
    # then sees at most two rows per person and day.
    weights = (ev.filter((F.col("cluster_id") == "WEIGHT") & (F.col("unit") == "kg")
                         & F.col("result_value").between(10, 500))
               .groupBy("person_id", "event_date").agg(F.max("result_value").alias("kg")))
    heights = (ev.filter((F.col("cluster_id") == "HEIGHT") & (F.col("unit") == "cm")
                         & F.col("result_value").between(50, 250))
               .groupBy("person_id", F.col("event_date").alias("h_date"))
               .agg(F.max_by("result_value", "id").alias("cm"), F.max("id").alias("height_id")))
    matched = asof_join(weights, heights, ["person_id"], "event_date", "h_date", ["cm"],
                        right_order=[F.col("height_id")])
    derived = (matched.filter(F.col("cm").isNotNull())
               .withColumn("bmi", F.round(F.col("kg") / F.pow(F.col("cm") / 100, 2), 2))
               .groupBy("person_id", "event_date").agg(F.max("bmi").alias("bmi"))
               .join(recorded.select("person_id", "event_date"), ["person_id", "event_date"],
                     "left_anti")
               .withColumn("is_derived", F.lit(True)))
    out = recorded.unionByName(derived).join(demo, "person_id", "left")
    adult = age_from_birth_month(F.col("birth_year"), F.col("birth_month"), F.col("event_date")) >= 18
    out = out.filter(F.coalesce(adult, F.lit(False)) & F.col("bmi").between(10, 150))
    return out.select("person_id", "event_date", "bmi", "is_derived",
                      bmi_band(F.col("bmi")).alias("band"))


def hba1c_standardised(spark, base=None) -> DataFrame:
    """HbA1c on both scales, the scale inferred from the value, with the <= 58 target."""
    ctx = as_context(spark, base)
    ev = ctx.coded(["HBA1C_IFCC", "HBA1C_DCCT"]).filter(F.col("result_value").isNotNull())
    v = F.col("result_value")
    scale = (F.when(v > 25, "IFCC").when(v < 20, "DCCT")
             .when(F.col("cluster_id") == "HBA1C_IFCC", "IFCC").otherwise("DCCT"))
    ev = ev.withColumn("scale", scale)
    ifcc = F.when(F.col("scale") == "IFCC", v).otherwise(F.round(10.929 * v - 23.5, 0))
    dcct = F.when(F.col("scale") == "DCCT", v).otherwise(F.round(0.09148 * v + 2.152, 1))
    out = ev.select("id", "person_id", "event_date", "scale", ifcc.alias("ifcc"),
                    dcct.alias("dcct"))
    return out.withColumn("meets_target", F.col("ifcc") <= 58)


def egfr_stage(v):
    return (F.when(v >= 90, "G1").when(v >= 60, "G2").when(v >= 45, "G3a").when(v >= 30, "G3b")
            .when(v >= 15, "G4").otherwise("G5"))


def acr_stage(v):
    return F.when(v < 3, "A1").when(v < 30, "A2").otherwise("A3")


def valid_egfr(ctx) -> DataFrame:
    return ctx.coded(["EGFR"]).filter(F.col("result_value").between(1, 200))


def valid_acr(ctx) -> DataFrame:
    return ctx.coded(["ACR"]).filter(F.col("result_value") > 0)


def kidney_function_bands(spark, base=None) -> DataFrame:
    """Latest valid eGFR and ACR per person with kidney stages."""
    ctx = as_context(spark, base)
    e = _latest_by_date(valid_egfr(ctx)).select(
        "person_id", F.col("result_value").alias("egfr"), F.col("event_date").alias("egfr_date"))
    a = _latest_by_date(valid_acr(ctx)).select(
        "person_id", F.col("result_value").alias("acr"), F.col("event_date").alias("acr_date"))
    out = e.join(a, "person_id", "full")
    return out.select("person_id", "egfr", "egfr_date",
                      F.when(F.col("egfr").isNotNull(), egfr_stage(F.col("egfr"))).alias("egfr_stage"),
                      "acr", "acr_date",
                      F.when(F.col("acr").isNotNull(), acr_stage(F.col("acr"))).alias("acr_stage"))


def cholesterol_latest(spark, base=None) -> DataFrame:
    """Latest valid total cholesterol (0.5-20) with raised (>= 5) and high (>= 6.2) flags."""
    ctx = as_context(spark, base)
    ev = ctx.coded(["CHOL"]).filter(F.col("result_value").between(0.5, 20))
    cur = _latest_by_date(ev)
    return cur.select("person_id", F.col("result_value").alias("value"), "event_date",
                      (F.col("result_value") >= 5).alias("is_raised"),
                      (F.col("result_value") >= 6.2).alias("is_high"))


@dataclass(frozen=True)
class UnitRule:
    """How one measure is brought to its standard unit."""

    measure: str
    cluster: str
    lower: float
    upper: float
    standard_units: tuple[str, ...]
    conversions: tuple[tuple[str, float], ...] = ()
    accept_in_bounds: bool = True


# Standard units, plausible bounds and unit conversions per measure.
UNIT_RULES = (
    UnitRule("height", "HEIGHT", 50, 250, ("cm",), (("m", 100.0),)),
    UnitRule("weight", "WEIGHT", 10, 500, ("kg",), (("g", 0.001),)),
    UnitRule("alt", "ALT", 1, 2000, ("u/l", "iu/l")),
)


def standardise_units_frame(events: DataFrame, rules=UNIT_RULES) -> DataFrame:
    """Apply unit rules in order: standard unit, conversion, any unit in bounds, reject."""
    parts = []
    for r in rules:
        ev = events.filter((F.col("cluster_id") == r.cluster) & F.col("result_value").isNotNull())
        v, u = F.col("result_value"), F.col("unit")

        def inb(x, r=r):
            return x.between(r.lower, r.upper)

        value = F.when(u.isin(*r.standard_units) & inb(v), v)
        reason = F.when(u.isin(*r.standard_units) & inb(v), F.lit("standard_unit"))
        for unit, factor in r.conversions:
            conv = v * F.lit(factor)
            value = value.when((u == unit) & inb(conv), conv)
            reason = reason.when((u == unit) & inb(conv), F.lit("converted"))
        if r.accept_in_bounds:
            value = value.when(inb(v), v)
            reason = reason.when(inb(v), F.lit("in_bounds"))
        reason = reason.otherwise(F.lit("rejected"))
        parts.append(ev.select("id", "person_id", F.lit(r.measure).alias("measure"),
                               v.alias("raw_value"), F.col("result_unit_code").alias("raw_unit"),
                               value.alias("value"), reason.alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def standardise_units(spark, base=None) -> DataFrame:
    """Heights, weights and ALT in standard units, implausible values rejected."""
    ctx = as_context(spark, base)
    return standardise_units_frame(ctx.coded([r.cluster for r in UNIT_RULES]))


def liver_panel_latest(spark, base=None) -> DataFrame:
    """Latest ALT (1-2000) per person with the abnormal (> 40) flag."""
    ctx = as_context(spark, base)
    ev = ctx.coded(["ALT"]).filter(F.col("result_value").between(1, 2000))
    cur = _latest_by_date(ev)
    return cur.select("person_id", F.col("result_value").alias("alt"),
                      F.col("event_date").alias("alt_date"), (F.col("result_value") > 40).alias("is_high"))


SMOKING = {"SMOK_CURR": ("current", 3), "SMOK_EX": ("ex", 2), "SMOK_NEVER": ("never", 1)}


def smoking_status_frame(ctx, as_of: str = AS_OF) -> DataFrame:
    ev = ctx.coded(list(SMOKING)).filter(F.col("event_date") <= lit_date(as_of))
    status = F.create_map(*[x for k, (s, _) in SMOKING.items() for x in (F.lit(k), F.lit(s))])
    rank = F.create_map(*[x for k, (_, r) in SMOKING.items() for x in (F.lit(k), F.lit(r))])
    ev = ev.withColumns({"status": status[F.col("cluster_id")], "_rank": rank[F.col("cluster_id")]})
    agg = ev.groupBy("person_id").agg(
        F.max_by("status", F.struct("event_date", "_rank")).alias("status"),
        F.max("event_date").alias("status_date"),
        F.bool_or(F.col("status") != "never").alias("_ever_smoked"))
    corrected = F.when((F.col("status") == "never") & F.col("_ever_smoked"), "ex") \
        .otherwise(F.col("status"))
    return agg.select("person_id", corrected.alias("status"), "status_date")


def smoking_status(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Latest smoking status at ``as_of``; 'never' after earlier smoking becomes 'ex'."""
    return smoking_status_frame(as_context(spark, base), as_of)


ETHNICITY_CLUSTERS = ("ETH_WHITE", "ETH_ASIAN", "ETH_BLACK", "ETH_MIXED", "ETH_OTHER")


def latest_ethnicity(spark, base=None) -> DataFrame:
    """Ethnic category from the latest stated code, else 'not_stated'."""
    ctx = as_context(spark, base)
    ev = ctx.coded([*ETHNICITY_CLUSTERS, "ETH_NS"])
    stated = F.col("cluster_id") != "ETH_NS"
    ev = ev.withColumn("ethnicity", F.when(stated, F.lower(F.regexp_replace("cluster_id", "^ETH_", "")))
                       .otherwise("not_stated"))
    best = latest(ev, ["person_id"], [stated.desc(), F.col("event_date").desc(),
                                      F.col("date_recorded").desc(), F.col("id").desc()])
    return best.select("person_id", "ethnicity", F.col("event_date").alias("ethnicity_date"))


def daily_bmi(ctx) -> DataFrame:
    """Valid recorded BMI (10-150) per person and date, the day's maximum."""
    ev = ctx.coded(["BMI_VAL"]).filter(F.col("result_value").between(10, 150))
    return ev.groupBy("person_id", "event_date").agg(F.max("result_value").alias("bmi"))


def obesity_state_transitions(spark, base=None, threshold: float = 30.0) -> DataFrame:
    """Obesity onset and resolution events from dated BMI readings."""
    ctx = as_context(spark, base)
    d = daily_bmi(ctx).withColumn("_obese", F.col("bmi") >= threshold)
    w = Window.partitionBy("person_id").orderBy("event_date")
    d = d.withColumn("_prev", F.lag("_obese").over(w))
    ev = (F.when(F.col("_obese") & (F.col("_prev").isNull() | ~F.col("_prev")), "onset")
          .when(~F.col("_obese") & F.coalesce(F.col("_prev"), F.lit(False)), "resolution"))
    return d.withColumn("event_type", ev).filter(F.col("event_type").isNotNull()) \
        .select("person_id", "event_date", "event_type", "bmi")


def ckd_confirmed_by_repeat(spark, base=None, min_gap: int = 90, max_gap: int = 730) -> DataFrame:
    """Abnormal eGFR (< 60) or ACR (>= 3) confirmed by the next abnormal reading 90-730 days on."""
    ctx = as_context(spark, base)
    ev = ctx.coded(["EGFR", "ACR"])
    abnormal = ev.filter(((F.col("cluster_id") == "EGFR") & (F.col("result_value") < 60))
                         | ((F.col("cluster_id") == "ACR") & (F.col("result_value") >= 3)))
    # One row per person, measure and day: a second reading on the same day has
    # a gap of 0, which never confirms, so the ordered window needs only days.
    abnormal = abnormal.select("person_id", F.lower("cluster_id").alias("measure"),
                               "event_date").distinct()
    w = Window.partitionBy("person_id", "measure").orderBy("event_date")
    x = abnormal.withColumn("_gap", F.datediff("event_date", F.lag("event_date").over(w)))
    return (x.filter(F.col("_gap").between(min_gap, max_gap))
            .groupBy("person_id", "measure").agg(F.min("event_date").alias("confirm_date")))
