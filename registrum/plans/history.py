"""Staging writes, incremental tables, histories, episodes and the person-month panel."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrum.functions.ages import age_from_birth_month
from registrum.functions.dates import lit_date, month_ends
from registrum.operators import incremental
from registrum.operators.relational import latest, live_rows
from registrum.plans.context import as_context
from registrum.session import job_dir
from registrum.sources import schemas, sinks, staging

# ------------------------------------------------------------------------- staging writes


def stage_observations(spark, base=None, out_dir: str | None = None) -> DataFrame:
    """Stage live observations: schema check, quarantine, clustered write, counts logged.

    Rows breaking the declared NOT NULL promises go to ``quarantine``; the
    staged table is range-clustered by ``person_id``; rows read and written
    are appended to ``run_log`` from the same write job.  Returns the written
    table.
    """
    ctx = as_context(spark, base)
    out = out_dir or job_dir(ctx.spark, "stage_observations")
    raw = ctx.t.observation
    ok, bad = staging.split_schema_failures(raw, schemas.OBSERVATION)
    sinks.write_quarantine(bad, f"{out}/quarantine", "schema")
    counts = sinks.write_with_counts(
        # The latest version is chosen first: an incomplete delete still ends its event.
        raw, lambda r: staging.split_schema_failures(
            staging.live_observations_full(r), schemas.OBSERVATION)[0].select(*staging.STAGED_OBSERVATION_COLUMNS),
        f"{out}/observation", "observation", cluster_by=["person_id", "id"])
    sinks.append_run_log(ctx.spark, f"{out}/run_log", 1, {"observation": counts})
    return ctx.spark.read.parquet(f"{out}/observation")


def stage_medication_orders_table(spark, base=None, out_dir: str | None = None) -> DataFrame:
    """Write the staged medication orders partitioned by order year and return them."""
    ctx = as_context(spark, base)
    out = out_dir or job_dir(ctx.spark, "stage_medication_orders")
    staged = ctx.staged_orders.withColumn("order_year", F.year("order_date"))
    sinks.clustered(staged, ["order_year", "person_id", "id"]).write.partitionBy("order_year").parquet(f"{out}/orders")
    return ctx.spark.read.parquet(f"{out}/orders").drop("order_year")


def row_count_log(spark, base=None, out_dir: str | None = None, run_id: int = 1) -> DataFrame:
    """Stage four source tables, logging rows read and kept from each writing pass."""
    ctx = as_context(spark, base)
    out = out_dir or job_dir(ctx.spark, "row_count_log")
    rules = {
        "observation": (ctx.t.observation,
                        lambda r: staging.live_observations_full(r)
                        .select(*staging.STAGED_OBSERVATION_COLUMNS)),
        "medication_order": (ctx.t.medication_order, live_rows),
        "patient": (ctx.t.patient, live_rows),
        "appointment": (ctx.t.appointment, live_rows),
    }
    counts = {}
    for name, (raw, rule) in rules.items():
        cluster = ["person_id", "id"] if name != "patient" else ["id"]
        counts[name] = sinks.write_with_counts(raw, rule, f"{out}/{name}", name, cluster_by=cluster)
    sinks.append_run_log(ctx.spark, f"{out}/run_log", run_id, counts)
    return (ctx.spark.read.parquet(f"{out}/run_log").filter(F.col("run_id") == run_id)
            .select("run_id", "table_name", "rows_read", "rows_written"))


UPSERT_COLUMNS = ["id", "person_id", "mapped_concept_code", "result_value", "lds_is_deleted",
                  "lds_start_date_time"]


def observation_incremental_upsert(spark, base=None, out_dir: str | None = None,
                                   first_cutoff: str = "2026-01-01") -> DataFrame:
    """Keep a staged observation table current by merging newly loaded rows by id.

    Run 1 loads rows before ``first_cutoff``; run 2 reads the cursor from the
    target and merges every row loaded at or after it.  Each run commits a new
    version after its data is written, so a stopped run leaves the previous
    version in place and a repeated run gives the same table.
    """
    ctx = as_context(spark, base)
    out = out_dir or job_dir(ctx.spark, "observation_incremental_upsert")
    table = incremental.VersionedTable(ctx.spark, f"{out}/target")
    source = ctx.t.observation.select(*UPSERT_COLUMNS)
    cutoff = _dt.datetime.fromisoformat(first_cutoff)
    incremental.incremental_upsert(table, source, ["id"], "lds_start_date_time", upper_bound=cutoff)
    incremental.incremental_upsert(table, source, ["id"], "lds_start_date_time")
    return table.read()


# ------------------------------------------------------------------------- histories

PATIENT_TRACKED = ["gender_code", "birth_year", "birth_month", "death_year", "death_month",
                   "lds_is_deleted"]


def patient_snapshots(patient: DataFrame) -> DataFrame:
    """Per id and load date, the state a snapshot run on that date sees (its latest row)."""
    p = patient.withColumn("run_date", F.to_date("lds_start_date_time"))
    return latest(p, ["id", "run_date"], [F.col("lds_start_date_time").desc(),
                                          *[F.col(c).desc_nulls_last() for c in PATIENT_TRACKED]])


# The last run date a stored version was written for: a version that closes later replaces its open form.
WRITTEN_THROUGH = "written_through"


def append_patient_history(table: incremental.VersionedTable, patient: DataFrame,
                           through: str | None = None) -> dict | None:
    """Append every snapshot run after the stored cursor (up to ``through``) to the history.

    The commit records the last run date applied; runs on or before it are
    never applied again, so re-running a run date changes nothing.  Returns
    the commit, or None when there was no new run.
    """
    last = table.latest_commit()
    snaps = patient_snapshots(patient)
    if through is not None:
        snaps = snaps.filter(F.col("run_date") <= lit_date(through))
    if last is not None and last["cursor"] is not None:
        snaps = snaps.filter(F.col("run_date") > lit_date(last["cursor"]))
    newest = snaps.agg(F.max("run_date")).first()[0]
    if newest is None:
        return None
    stored = table.read()
    changed = (incremental.scd2_from_snapshots(snaps, "id", "run_date", PATIENT_TRACKED) if stored is None else
               incremental.scd2_changes(stored, snaps, "id", "run_date", PATIENT_TRACKED))
    return table.append(changed.withColumn(WRITTEN_THROUGH, F.lit(newest)), ["id", "valid_from"], WRITTEN_THROUGH,
                        cursor=newest.isoformat())


def patient_history_snapshot(spark, base=None, out_dir: str | None = None,
                             first_through: str = "2025-12-31") -> DataFrame:
    """Type-2 history of patient records as daily snapshot runs record it.

    Each calendar date of ``lds_start_date_time`` is a run that sees, per id,
    the latest row loaded by the end of that date.  The history table is kept
    by appending runs in batches: a first batch through ``first_through``,
    then every later run, then the same again (which changes nothing).
    Returns the stored history.
    """
    ctx = as_context(spark, base)
    out = out_dir or job_dir(ctx.spark, "patient_history_snapshot")
    table = incremental.VersionedTable(ctx.spark, f"{out}/history")
    append_patient_history(table, ctx.t.patient, through=first_through)
    append_patient_history(table, ctx.t.patient)
    append_patient_history(table, ctx.t.patient)
    return table.read().drop(WRITTEN_THROUGH)


def smoking_timeline(ctx) -> DataFrame:
    """Smoking status per person as it stood after each event date."""
    from registrum.plans.measurements import SMOKING

    ev = ctx.coded(list(SMOKING))
    status = F.create_map(*[x for k, (s, _) in SMOKING.items() for x in (F.lit(k), F.lit(s))])
    rank = F.create_map(*[x for k, (_, r) in SMOKING.items() for x in (F.lit(k), F.lit(r))])
    ev = ev.withColumns({"s": status[F.col("cluster_id")], "r": rank[F.col("cluster_id")]})
    day = ev.groupBy("person_id", "event_date").agg(
        F.max_by("s", "r").alias("day_status"), F.bool_or(F.col("s") != "never").alias("smoked"))
    w = Window.partitionBy("person_id").orderBy("event_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ever = F.max(F.col("smoked").cast("int")).over(w) == 1
    return day.select("person_id", "event_date",
                      F.when((F.col("day_status") == "never") & ever, "ex")
                      .otherwise(F.col("day_status")).alias("status"))


def status_history(ctx, through: str) -> DataFrame:
    """Closed intervals of each person's smoking status, from the events up to a day."""
    t = smoking_timeline(ctx).filter(F.col("event_date") <= lit_date(through))
    w = Window.partitionBy("person_id").orderBy("event_date")
    changes = (t.withColumn("_prev", F.lag("status").over(w))
               .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("status"))))
    return changes.select("person_id", F.col("event_date").alias("valid_from"),
                          F.date_sub(F.lead("event_date").over(w), 1).alias("valid_to"), "status")


STATUS_RUNS = ("2026-03-30", "2026-03-31", "2026-03-31")


def person_status_daily_history(spark, base=None, out_dir: str | None = None, since: str = "2026-03-29",
                                runs: tuple[str, ...] = STATUS_RUNS) -> DataFrame:
    """Day-grain history of each person's smoking status, kept in a stored table.

    The table starts with the history up to ``since``; each daily run then
    compares the open versions with the status of its day.  A changed version
    closes at yesterday, and one opened the same day is overwritten, so a
    second run on one day changes nothing.
    """
    from registrum.plans.measurements import smoking_status

    ctx = as_context(spark, base)
    table = incremental.VersionedTable(ctx.spark, out_dir or job_dir(ctx.spark, "person_status_daily_history"))
    if table.latest_commit() is None:
        table.commit(status_history(ctx, since), cursor=since)
    for day in runs:
        current = smoking_status(ctx, as_of=day).select("person_id", "status")
        table.commit(incremental.daily_history(table.read(), current, "person_id", day, ["status"]), cursor=day)
    return table.read().select("person_id", "status", "valid_from", "valid_to",
                               F.col("valid_to").isNull().alias("is_current"))


# ------------------------------------------------------------------------- episodes

EPISODE_CONDITIONS = {
    "af": ("AF_DX", "AF_RES"), "hyp": ("HYP_DX", "HYP_RES"), "hf": ("HF_DX", "HF_RES"),
    "ast": ("AST_DX", "AST_RES"), "copd": ("COPD_DX", "COPD_RES"), "ckd": ("CKD_DX", "CKD_RES"),
    "dep": ("DEP_DX", "DEP_RES"), "smi": ("SMI_DX", "SMI_RES"), "diab": ("DIAB_DX", "DIAB_RES"),
    "pall": ("PALL_DX", "PALL_NI"),
}


def episodes_frame(events: DataFrame) -> DataFrame:
    """Number condition episodes from dated onset (kind 0) and resolution (kind 1) rows.

    ``events`` has person_id, condition, event_date, kind and id.  An episode
    starts at the first onset and at each onset directly after a resolution;
    it ends at its last resolution (NULL if none).
    """
    # Rows of one kind on one date cannot start two episodes, so they are first
    # folded into one counted row (map-side): the ordered window then sees at
    # most two rows per person, condition and day, however many events a
    # person has.
    days = events.groupBy("person_id", "condition", "event_date", "kind").agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("person_id", "condition").orderBy("event_date", "kind")
    prev = F.lag("kind").over(w)
    x = days.withColumn("_start", F.when((F.col("kind") == 0) & (prev.isNull() | (prev == 1)), 1)
                        .otherwise(0))
    x = x.withColumn("episode_number", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    x = x.filter(F.col("episode_number") > 0)
    ep = x.groupBy("person_id", "condition", "episode_number").agg(
        F.min(F.when(F.col("kind") == 0, F.col("event_date"))).alias("start_date"),
        F.max(F.when(F.col("kind") == 1, F.col("event_date"))).alias("end_date"),
        F.sum(F.when(F.col("kind") == 0, F.col("_n")).otherwise(0)).alias("onset_events"))
    return ep.withColumn("status", F.when(F.col("end_date").isNotNull(), "resolved")
                         .otherwise("active"))


def condition_episodes(spark, base=None, conditions: dict | None = None) -> DataFrame:
    """Numbered condition episodes per person with start, end and status."""
    ctx = as_context(spark, base)
    conds = conditions or EPISODE_CONDITIONS
    role = {}
    for name, (dx, res) in conds.items():
        role[dx] = (name, 0)
        role[res] = (name, 1)
    to_cond = F.create_map(*[x for k, (n, _) in role.items() for x in (F.lit(k), F.lit(n))])
    to_kind = F.create_map(*[x for k, (_, kd) in role.items() for x in (F.lit(k), F.lit(kd))])
    ev = ctx.coded(list(role)).select(
        "person_id", to_cond[F.col("cluster_id")].alias("condition"), "event_date",
        to_kind[F.col("cluster_id")].alias("kind"), "id")
    return episodes_frame(ev).select("person_id", "condition", "episode_number", "start_date",
                                     "end_date", "onset_events", "status")


# ------------------------------------------------------------------------- person-month panel

PANEL_CONDITIONS = ("diab", "hyp", "af", "ast", "ckd", "dep")
PANEL_NEW = ("diab", "hyp")


def panel_months(first: str = "2021-03-01", last: str = "2026-02-01") -> list[_dt.date]:
    return [d.replace(day=1) for d in month_ends(first, last)]


def person_month_panel(spark, base=None, out_dir: str | None = None,
                       first_month: str = "2021-03-01", last_month: str = "2026-02-01",
                       first_run_last_month: str = "2025-08-01") -> DataFrame:
    """The stored sixty-month panel, kept up to date by appending months.

    A first run stores the months through ``first_run_last_month``; a second
    run appends only the later months (checking the stored schema first).
    Returns the stored panel.
    """
    ctx = as_context(spark, base)
    out = out_dir or job_dir(ctx.spark, "person_month_panel")
    store_person_month_panel(ctx, None, f"{out}/panel", first_month=first_month,
                             last_month=first_run_last_month)
    store_person_month_panel(ctx, None, f"{out}/panel", first_month=first_month,
                             last_month=last_month)
    return incremental.VersionedTable(ctx.spark, f"{out}/panel").read()


def _overlapping(months: list, start, end):
    """The given months that the closed span from ``start`` to ``end`` touches."""
    return F.filter(F.array(*[lit_date(m) for m in months]),
                    lambda m: (start <= F.last_day(m)) & (end.isNull() | (end >= m)))


def registered_months(ctx, months: list) -> DataFrame:
    """Each registered person's practice by month: the registration started last of those in the month."""
    from registrum.plans.identity import registrations

    lo, hi = lit_date(min(months)), lit_date(max(months))
    regs = registrations(ctx).filter((F.col("start_date") <= F.last_day(hi))
                                     & (F.col("end_date").isNull() | (F.col("end_date") >= lo)))
    rm = regs.select("person_id", "id", "practice_code", "start_date",
                     F.explode(_overlapping(months, F.col("start_date"), F.col("end_date"))).alias("month_start"))
    return latest(rm, ["person_id", "month_start"], [F.col("start_date").desc(), F.col("id").desc()])


def episode_months(ctx, months: list, conditions: tuple[str, ...]) -> DataFrame:
    """Months at whose end an episode is active, and whether it started in the month."""
    eps = condition_episodes(ctx, conditions={c: EPISODE_CONDITIONS[c] for c in conditions})
    active = F.filter(F.array(*[lit_date(m) for m in months]), lambda m: (F.col("start_date") <= F.last_day(m))
                      & (F.col("end_date").isNull() | (F.col("end_date") > F.last_day(m))))
    em = eps.select("person_id", "condition", "start_date", F.explode(active).alias("month_start"))
    return em.withColumn("is_new", F.trunc("start_date", "month") == F.col("month_start"))


def person_month_rows(spark, base=None, first_month: str = "2021-03-01",
                      last_month: str = "2026-02-01", months: list | None = None) -> DataFrame:
    """Registered people by month with month-end age, practice and condition flags.

    Each registration and each episode is exploded only into the panel months
    it overlaps, so the panel never joins people against a calendar.
    """
    from registrum.plans.identity import golden_demographics

    ctx = as_context(spark, base)
    wanted = months if months is not None else panel_months(first_month, last_month)
    if not wanted:
        return ctx.spark.createDataFrame([], _PANEL_SCHEMA)
    panel = registered_months(ctx, wanted)
    demo = golden_demographics(ctx).select("person_id", "birth_year", "birth_month", "death_date")
    month_end = F.last_day("month_start")
    on = F.when(F.col("death_date") < month_end, F.col("death_date")).otherwise(month_end)
    panel = panel.join(demo, "person_id", "left").select(
        "person_id", "month_start", "practice_code",
        age_from_birth_month(F.col("birth_year"), F.col("birth_month"), on).alias("age"))
    em = episode_months(ctx, wanted, PANEL_CONDITIONS)
    flags = em.groupBy("person_id", "month_start").agg(
        *[F.bool_or(F.col("condition") == c).alias(f"has_{c}") for c in PANEL_CONDITIONS],
        *[F.bool_or((F.col("condition") == c) & F.col("is_new")).alias(f"new_{c}")
          for c in PANEL_NEW])
    out = panel.join(flags, ["person_id", "month_start"], "left")
    cols = [f"has_{c}" for c in PANEL_CONDITIONS] + [f"new_{c}" for c in PANEL_NEW]
    return out.select("person_id", "month_start", "practice_code", "age",
                      *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in cols])


_PANEL_SCHEMA = ("person_id bigint, month_start date, practice_code string, age int, "
                 + ", ".join(f"has_{c} boolean" for c in PANEL_CONDITIONS) + ", "
                 + ", ".join(f"new_{c} boolean" for c in PANEL_NEW))


def store_person_month_panel(spark, base, table_root: str, full_refresh: bool = False,
                             first_month: str = "2021-03-01", last_month: str = "2026-02-01"
                             ) -> dict:
    """Append only months after the last stored month (or rebuild all on request)."""
    ctx = as_context(spark, base)
    table = incremental.VersionedTable(ctx.spark, table_root)
    months = panel_months(first_month, last_month)
    return incremental.append_periods(
        ctx.spark, table, lambda todo: person_month_rows(ctx, months=todo), "month_start", months,
        full_refresh=full_refresh)

