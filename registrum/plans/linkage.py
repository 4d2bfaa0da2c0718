"""Records that belong together, and each person's circumstances over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrum.functions.dates import lit_date
from registrum.operators.components import connected_components
from registrum.operators.intervals import merge_timelines, settle_versions
from registrum.operators.relational import live_rows
from registrum.plans.context import AS_OF, as_context
from registrum.plans.identity import registrations
from registrum.plans.measurements import ETHNICITY_CLUSTERS
from registrum.session import job_dir

LAST_CHARACTER = "\U0010ffff"  # sorts names of people and pseudonyms after every record id


def linked_record_groups(spark, base=None) -> DataFrame:
    """Patient records joined by any chain of shared people or pseudonyms, for review before a merge.

    Records link to the people and pseudonyms they name rather than to each
    other, so a person with many records adds one link per record, not pairs.
    A record that shares nothing is a group of its own.
    """
    ctx = as_context(spark, base)
    records = live_rows(ctx.t.patient).filter(F.col("is_dummy_patient") == F.lit(False)).select(
        F.col("id").alias("patient_id"), "sk_patient_id")
    people = records.select("patient_id").join(
        ctx.t.patient_person.filter("person_id is not null").select("patient_id", "person_id").distinct(), "patient_id")

    def links(df: DataFrame, column: str) -> DataFrame:
        return df.filter(F.col(column).isNotNull()).select(
            F.col("patient_id").alias("a"), F.concat(F.lit(f"{LAST_CHARACTER}{column}:"), F.col(column)).alias("b"))

    groups = connected_components(links(people, "person_id").union(links(records, "sk_patient_id")),
                                  job_dir(ctx.spark, "linked_record_groups"))
    grouped = records.join(groups, records.patient_id == groups.node, "left").select(
        "patient_id", "sk_patient_id", F.coalesce("component", "patient_id").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("records"),
                                            F.count_distinct("sk_patient_id").alias("pseudonyms"))
    named = people.join(grouped.select("patient_id", "group_id"), "patient_id").groupBy("group_id").agg(
        F.count_distinct("person_id").alias("people"))
    n = F.coalesce("people", F.lit(0))
    return (grouped.join(sizes, "group_id").join(named, "group_id", "left")
            .select("patient_id", "group_id", "records", n.alias("people"), "pseudonyms",
                    ((n > 1) | (F.col("pseudonyms") > 1)).alias("needs_review")))


def ethnicity_periods(ctx) -> DataFrame:
    """Half-open periods of each person's ethnicity as known on the day: the latest stated, else 'not_stated'."""
    events = ctx.coded([*ETHNICITY_CLUSTERS, "ETH_NS"])
    stated = F.when(F.col("cluster_id") != "ETH_NS", F.struct("date_recorded", "id"))
    days = events.groupBy("person_id", F.col("event_date").alias("start_date")).agg(
        F.max_by(F.lower(F.substring("cluster_id", 5, 100)), stated).alias("_stated"))
    w = Window.partitionBy("person_id").orderBy("start_date")
    return days.select("person_id", "start_date", F.lead("start_date").over(w).alias("end_date"),
                       F.coalesce(F.last("_stated", ignorenulls=True).over(w), F.lit("not_stated")).alias("ethnicity"))


def demographics_history(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Longest periods in which a person's practice, small area and ethnicity stayed the same.

    Covers the days up to ``as_of`` with a valid registration.  ``end_date``
    is the day after the last one, or NULL for the period that reaches ``as_of``.
    """
    ctx = as_context(spark, base)
    places = ctx.t.patient_address.filter("person_id is not null and start_date is not null").select(
        "id", "person_id", "lsoa_code", F.to_date("start_date").alias("start_date"), F.to_date("end_date").alias("end_date"))
    practices = registrations(ctx).filter("person_id is not null").withColumn("registered", F.lit(True))
    pieces = merge_timelines({
        "gp": (settle_versions(practices, "person_id", ["practice_code", "registered"]), "start_date", "end_date",
               ["practice_code", "registered"]),
        "home": (settle_versions(places, "person_id", ["lsoa_code"]), "start_date", "end_date", ["lsoa_code"]),
        "stated": (ethnicity_periods(ctx), "start_date", "end_date", ["ethnicity"]),
    }, "person_id").filter(F.col("gp_registered") & (F.col("piece_start") <= lit_date(as_of)))
    w = Window.partitionBy("person_id").orderBy("piece_start")
    state = F.struct("gp_practice_code", "home_lsoa_code", "stated_ethnicity")
    goes_on = F.lag("piece_end").over(w).eqNullSafe(F.col("piece_start")) & F.lag(state).over(w).eqNullSafe(state)
    runs = pieces.withColumn("_new", (~goes_on).cast("int")).withColumn("_run", F.sum("_new").over(w))
    end = F.max(F.coalesce("piece_end", F.lit("9999-12-31").cast("date")))
    return runs.groupBy("person_id", "_run").agg(
        F.min("piece_start").alias("start_date"), F.when(end <= lit_date(as_of), end).alias("end_date"),
        F.first(state).alias("_state")).select(
        "person_id", "start_date", "end_date", F.col("_state.gp_practice_code").alias("practice_code"),
        F.col("_state.home_lsoa_code").alias("lsoa_code"), F.col("_state.stated_ethnicity").alias("ethnicity"),
        F.col("end_date").isNull().alias("is_current"))
