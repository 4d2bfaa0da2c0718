"""Identity, demographics, registrations and geography.

People (``person_id``) own one or more practice records (``patient_id``);
hospital data carries a cross-dataset pseudonym (``sk_patient_id``).  These
jobs resolve one best value per person and field, and turn registration
episodes into clean, dated history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrum.functions.ages import age_from_birth_month
from registrum.functions.dates import lit_date, mid_month_date, safe_make_date
from registrum.operators.relational import latest, live_rows
from registrum.plans.context import AS_OF, as_context

_ORDER = ("lds_start_date_time", "id")


def _by_load(cond=None):
    """Ordering struct: later load first, then greater record id."""
    s = F.struct(*[F.col(c) for c in _ORDER])
    return s if cond is None else F.when(cond, s)


def golden_demographics_frame(records: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One demographic row per person from linked live, non-dummy records.

    gender: the latest loaded F or M, else 'U' when any record says U.
    birth: the latest loaded record with year and month, else the latest
    record's year with no month.  death: the 15th of the latest record's death
    month.  age: whole years from the first of the birth month to the death
    date when earlier than ``as_of``, else to ``as_of``.
    """
    fm = F.col("gender_code").isin("F", "M")
    both_birth = F.col("birth_year").isNotNull() & F.col("birth_month").isNotNull()
    both_death = F.col("death_year").isNotNull() & F.col("death_month").isNotNull()
    agg = records.groupBy("person_id").agg(
        F.max_by("gender_code", _by_load(fm)).alias("_g"),
        F.bool_or(F.col("gender_code") == "U").alias("_has_u"),
        F.max_by(F.struct("birth_year", "birth_month"), _by_load(both_birth)).alias("_b"),
        F.max_by("birth_year", _by_load()).alias("_by_latest"),
        F.max_by(F.struct("death_year", "death_month"), _by_load(both_death)).alias("_d"),
    )
    ref = lit_date(as_of)
    death = safe_make_date(F.col("_d.death_year"), F.col("_d.death_month"), 15)
    birth_year = F.coalesce(F.col("_b.birth_year"), F.col("_by_latest"))
    birth_month = F.col("_b.birth_month")
    out = agg.select(
        "person_id",
        F.coalesce(F.col("_g"), F.when(F.col("_has_u"), F.lit("U"))).alias("gender"),
        birth_year.cast("int").alias("birth_year"),
        birth_month.cast("int").alias("birth_month"),
        death.alias("death_date"),
    )
    on = F.when(F.col("death_date") < ref, F.col("death_date")).otherwise(ref)
    return out.withColumns({
        "age": age_from_birth_month(F.col("birth_year"), F.col("birth_month"), on),
        "is_deceased": F.coalesce(F.col("death_date") <= ref, F.lit(False)),
    })


def golden_demographics(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Best gender, birth, death and age per person at ``as_of``."""
    ctx = as_context(spark, base)
    return ctx.memo(("golden_demographics", as_of),
                    lambda: golden_demographics_frame(ctx.patient_records, as_of))


def person_bridge(spark, base=None) -> DataFrame:
    """Distinct record-to-person links with split and shared-record flags."""
    ctx = as_context(spark, base)
    pat = live_rows(ctx.t.patient).filter(
        F.col("sk_patient_id").isNotNull() & F.col("birth_year").isNotNull()
        & (F.col("is_dummy_patient") == F.lit(False)))
    links = (ctx.t.patient_person.select("patient_id", "person_id").distinct()
             .join(pat.select(F.col("id").alias("patient_id"), "sk_patient_id"), "patient_id"))
    per_person = links.groupBy("person_id").agg(
        F.count_distinct("patient_id").alias("records_per_person"))
    per_record = links.groupBy("patient_id").agg(
        (F.count_distinct("person_id") > 1).alias("is_shared_record"))
    return (links.join(per_person, "person_id").join(per_record, "patient_id")
            .select("patient_id", "person_id", "sk_patient_id", "records_per_person",
                    "is_shared_record"))


def resolve_death(spark, base=None) -> DataFrame:
    """GP death date per person (mid-month estimate) and agreement across records."""
    ctx = as_context(spark, base)
    rec = ctx.patient_records.filter(F.col("death_year").isNotNull()
                                     & F.col("death_month").isNotNull())
    agg = rec.groupBy("person_id").agg(
        F.max_by(F.struct("death_year", "death_month"), _by_load()).alias("_d"),
        F.count_distinct("death_year", "death_month").alias("_n"))
    return agg.select("person_id",
                      mid_month_date(F.col("_d.death_year"), F.col("_d.death_month"))
                      .alias("death_date"),
                      (F.col("_n") == 1).alias("records_agree"))


def registrations_frame(episodes: DataFrame, demographics: DataFrame) -> DataFrame:
    """Clean regular registrations with sequence, latest flag and neighbours.

    Live regular episodes with a start; 'Left' without an end is dropped (a
    missing status is not 'Left'); an
    end before the start counts as open; the end is capped at death and a
    start after death drops the episode.
    """
    ep = live_rows(episodes).filter(
        (F.col("episode_type_source_code") == "Regular")
        & F.col("episode_of_care_start_date").isNotNull()
        & ~(F.coalesce(F.col("episode_status_source_code") == "Left", F.lit(False))
            & F.col("episode_of_care_end_date").isNull()))
    start = F.to_date("episode_of_care_start_date")
    raw_end = F.to_date("episode_of_care_end_date")
    ep = ep.select("id", "person_id", F.col("organisation_code_publisher").alias("practice_code"),
                   start.alias("start_date"),
                   F.when(raw_end >= start, raw_end).alias("end_date"))
    deaths = demographics.select("person_id", "death_date")
    ep = ep.join(deaths, "person_id", "left").filter(
        F.col("death_date").isNull() | (F.col("start_date") <= F.col("death_date")))
    ep = ep.withColumn("end_date", F.when(
        F.col("death_date").isNotNull()
        & (F.col("end_date").isNull() | (F.col("death_date") < F.col("end_date"))),
        F.col("death_date")).otherwise(F.col("end_date"))).drop("death_date")
    w = Window.partitionBy("person_id").orderBy("start_date", "id")
    wall = Window.partitionBy("person_id")
    return ep.select(
        "id", "person_id", "practice_code", "start_date", "end_date",
        F.row_number().over(w).cast("int").alias("seq"),
        (F.row_number().over(w) == F.count(F.lit(1)).over(wall)).alias("is_latest"),
        F.lag("practice_code").over(w).alias("prev_practice"),
        F.lead("practice_code").over(w).alias("next_practice"),
    )


def registrations(spark, base=None) -> DataFrame:
    """Clean GP registration history per person."""
    ctx = as_context(spark, base)
    return ctx.memo("registrations", lambda: registrations_frame(ctx.t.episode_of_care,
                                                                 golden_demographics(ctx)))


def current_registrations(regs: DataFrame, as_of: str) -> DataFrame:
    """Registrations whose closed interval covers ``as_of``."""
    d = lit_date(as_of)
    return regs.filter((F.col("start_date") <= d)
                       & (F.col("end_date").isNull() | (F.col("end_date") >= d)))


def list_members(ctx, as_of: str = AS_OF) -> DataFrame:
    """(practice, person) pairs counted in the practice list on ``as_of``."""
    regs = current_registrations(registrations(ctx), as_of)
    demo = golden_demographics(ctx, as_of=as_of).select("person_id", "is_deceased")
    return (regs.join(demo, "person_id", "left")
            .filter(~F.coalesce(F.col("is_deceased"), F.lit(False))))


def practice_list_size(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Living, registered people per practice on ``as_of``."""
    ctx = as_context(spark, base)
    return (list_members(ctx, as_of).groupBy("practice_code")
            .agg(F.count_distinct("person_id").alias("list_size")))


def person_practice(ctx, as_of: str = AS_OF) -> DataFrame:
    """Each listed person's practice: the current registration started last."""
    return ctx.memo(("person_practice", as_of), lambda: latest(
        list_members(ctx, as_of), ["person_id"], [F.col("start_date").desc(), F.col("id").desc()])
        .select("person_id", "practice_code"))


def person_geography(spark, base=None) -> DataFrame:
    """Current small area and dwelling hash from the newest open address."""
    ctx = as_context(spark, base)
    addr = ctx.t.patient_address.filter(F.col("end_date").isNull()
                                        & F.col("start_date").isNotNull())
    cur = latest(addr, ["person_id"], [F.col("start_date").desc(),
                                       F.col("lds_start_date_time").desc(), F.col("id").desc()])
    return cur.select("person_id", "lsoa_code", "postcode_hash",
                      F.to_date("start_date").alias("start_date"))


def households(spark, base=None) -> DataFrame:
    """Dwellings by shared address hash, sized, with their members."""
    ctx = as_context(spark, base)
    geo = person_geography(ctx).filter(F.col("postcode_hash").isNotNull())
    return geo.groupBy("postcode_hash").agg(
        F.count_distinct("person_id").alias("members"),
        F.max("start_date").alias("newest_start"),
        F.array_sort(F.collect_set("person_id")).alias("member_ids"))


def infer_birth_month(spark, base=None) -> DataFrame:
    """Birth month estimated from the oldest recorded age at an event."""
    ctx = as_context(spark, base)
    ev = ctx.live_obs.filter(F.col("age_at_event").isNotNull()
                             & F.col("clinical_date").isNotNull())
    month = F.trunc("clinical_date", "month")
    agg = ev.groupBy("person_id").agg(
        F.max("age_at_event").alias("max_age"),
        F.min_by(month, F.struct(-F.col("age_at_event"), month)).alias("first_month_at_max_age"))
    return agg.select("person_id", F.col("max_age").cast("int").alias("max_age"),
                      "first_month_at_max_age",
                      F.add_months("first_month_at_max_age", -12 * F.col("max_age"))
                      .alias("est_birth_month"))


def overlapping_registrations(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Pairs of current regular registrations of one person at different practices.

    The self-join is on ``person_id`` among *current* registrations only, a
    set bounded by how many practices a person is registered with at once.
    """
    ctx = as_context(spark, base)
    cur = current_registrations(registrations(ctx), as_of).select(
        "person_id", "id", "practice_code", "start_date")
    a = cur.select("person_id", F.col("id").alias("id_a"), F.col("practice_code").alias("practice_a"),
                   F.col("start_date").alias("start_a"))
    b = cur.select("person_id", F.col("id").alias("id_b"), F.col("practice_code").alias("practice_b"),
                   F.col("start_date").alias("start_b"))
    pairs = a.join(b, "person_id").filter((F.col("id_a") < F.col("id_b"))
                                          & (F.col("practice_a") != F.col("practice_b")))
    overlap = F.datediff(lit_date(as_of), F.greatest("start_a", "start_b")).cast("int")
    return pairs.select("person_id", "id_a", "id_b", "practice_a", "practice_b",
                        overlap.alias("overlap_days"),
                        F.when(overlap > 90, "high").otherwise("low").alias("severity"))


def year_end_dates(last_year: int = 2026, n: int = 5) -> list[_dt.date]:
    return [_dt.date(y, 3, 31) for y in range(last_year - n + 1, last_year + 1)]


def registration_state_at_year_ends(spark, base=None, last_year: int = 2026,
                                    n_years: int = 5) -> DataFrame:
    """Practice of each person on each of the last ``n_years`` 31 Marches.

    Each registration expands only to the snapshot dates it covers (at most
    ``n_years``), so there is no join against a calendar.
    """
    ctx = as_context(spark, base)
    regs = registrations(ctx)
    dates = F.array(*[lit_date(d) for d in year_end_dates(last_year, n_years)])
    covered = F.filter(dates, lambda d: (d >= F.col("start_date"))
                       & (F.col("end_date").isNull() | (d <= F.col("end_date"))))
    snap = regs.select("person_id", "id", "practice_code", "end_date",
                       F.explode(covered).alias("snapshot_date"))
    best = latest(snap, ["person_id", "snapshot_date"],
                  [F.col("end_date").desc_nulls_first(), F.col("id").desc()])
    return best.select("person_id", "snapshot_date", "practice_code",
                       F.col("id").alias("registration_id"))
