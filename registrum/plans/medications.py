"""Prescribing: drug-cluster issues, class recency, current repeats, polypharmacy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrum.definitions.reference_values import DRUG_CLASS_BNF_PREFIXES
from registrum.functions.dates import fiscal_year_start, lit_date, months_back
from registrum.operators.intervals import constant_count_intervals
from registrum.operators.metrics import Derived, Dimension, Link, SemanticModel, metrics
from registrum.operators.relational import latest, latest_version
from registrum.plans.context import AS_OF, as_context
from registrum.sources import staging

REPEAT_TYPES = ("repeat", "repeat dispensing")


def stage_medication_orders(spark, base=None) -> DataFrame:
    """Live medication issues with course type and BNF code."""
    return as_context(spark, base).staged_orders


def medication_cluster_orders(spark, base=None) -> DataFrame:
    """Dated issues per person for every drug cluster."""
    return as_context(spark, base).drug_orders()


def drug_classes(bnf_code, classes: dict[str, tuple[str, ...]] = DRUG_CLASS_BNF_PREFIXES):
    """Array of the drug classes whose BNF prefix starts ``bnf_code``.

    The class table is a literal array evaluated per row, so classifying needs
    no join at all.
    """
    table = F.array(*[F.struct(F.lit(c).alias("c"), F.lit(p).alias("p"))
                      for c, ps in classes.items() for p in ps])
    hits = F.filter(table, lambda s: bnf_code.startswith(s["p"]))
    return F.array_distinct(F.transform(hits, lambda s: s["c"]))


def drug_class_orders(ctx, as_of: str = AS_OF) -> DataFrame:
    """Live orders up to ``as_of`` with one row per matching drug class."""
    orders = ctx.staged_orders.filter((F.col("order_date") <= lit_date(as_of))
                                      & F.col("bnf_code").isNotNull())
    return orders.withColumn("drug_class", F.explode(drug_classes(F.col("bnf_code"))))


def drug_class_recency(spark, base=None, as_of: str = AS_OF) -> DataFrame:
    """Latest issue per person and drug class, with 3, 6 and 12 month flags."""
    ctx = as_context(spark, base)
    x = drug_class_orders(ctx, as_of)
    d = F.col("order_date")
    return x.groupBy("person_id", "drug_class").agg(
        F.max(d).alias("latest_order_date"),
        F.count_distinct("id").alias("orders_total"),
        F.bool_or(d >= months_back(as_of, 3)).alias("in_last_3_months"),
        F.bool_or(d >= months_back(as_of, 6)).alias("in_last_6_months"),
        F.bool_or(d >= months_back(as_of, 12)).alias("in_last_12_months"))


def current_repeat_medications(spark, base=None, as_of: str = AS_OF,
                               default_days: int = 28) -> DataFrame:
    """Repeat drugs still supplied on ``as_of``, counted per person with BNF chapters."""
    ctx = as_context(spark, base)
    rep = ctx.staged_orders.filter(F.col("authorisation_type").isin(*REPEAT_TYPES)
                                   & (F.col("order_date") <= lit_date(as_of)))
    last = latest(rep, ["person_id", "mapped_concept_code"],
                  [F.col("order_date").desc(), F.col("id").desc()])
    cur = last.filter(F.date_add("order_date", F.coalesce("duration_days", F.lit(default_days)))
                      >= lit_date(as_of))
    return cur.groupBy("person_id").agg(
        F.count_distinct("mapped_concept_code").alias("n_current"),
        F.array_sort(F.collect_set(F.substring("bnf_code", 1, 2))).alias("bnf_chapters"))


def polypharmacy_history(spark, base=None, default_days: int = 28, min_days: int = 3
                         ) -> DataFrame:
    """Intervals of a constant count of concurrently supplied distinct drugs.

    Supply covers ``[order_date, order_date + duration]`` (28 days when
    missing).  Counts come from a +1/-1 sweep over merged supply per drug;
    equal neighbours are merged, then pieces shorter than ``min_days`` and
    pieces with no drug are dropped (neighbours left equal stay separate).
    """
    ctx = as_context(spark, base)
    # Supply starting the same day for the same drug is covered by its longest
    # order, so orders are folded per person, drug and day before the sweep.
    o = ctx.staged_orders.groupBy(
        "person_id", "mapped_concept_code", F.col("order_date").alias("s")).agg(
        F.max(F.date_add("order_date", F.coalesce("duration_days", F.lit(default_days))))
        .alias("e"))
    pieces = constant_count_intervals(o, "person_id", "mapped_concept_code", "s", "e")
    w = Window.partitionBy("person_id").orderBy("start_date")
    pieces = pieces.withColumn("_chg", F.when(F.lag("count").over(w) == F.col("count"), 0)
                               .otherwise(1))
    pieces = pieces.withColumn("_grp", F.sum("_chg").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = pieces.groupBy("person_id", "_grp").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"),
        F.first("count").alias("drug_count"))
    kept = merged.filter((F.datediff("end_date", "start_date") + 1 >= min_days)
                         & (F.col("drug_count") > 0))
    return kept.select("person_id", "start_date", "end_date",
                       F.col("drug_count").cast("int").alias("drug_count"),
                       (F.col("drug_count") >= 5).alias("is_5_plus"),
                       (F.col("drug_count") >= 10).alias("is_10_plus"))


def prescribing_model(ctx) -> SemanticModel:
    """Measures of medication issues by practice of the patient record, financial year and drug section."""
    orders = staging.stage_medication_orders(ctx.t.medication_order, ctx.t.medication_statement,
                                             ctx.t.drug_dictionary, also=("patient_id",))
    records = latest_version(ctx.t.patient).select(F.col("id").alias("patient_id"), "registered_practice_code")
    course = F.col("authorisation_type")
    return SemanticModel(
        rows=orders,
        links={"patient_record": Link(records, "patient_id")},
        measures={
            "orders": F.count(F.lit(1)),
            "people": F.count_distinct("person_id"),
            "total_cost": F.sum("estimated_cost"),
            "costed_orders": F.count("estimated_cost"),
            "repeat_orders": F.count_if(course.isin(*REPEAT_TYPES)),
            "acute_orders": F.count_if(course == "acute"),
        },
        derived={"mean_cost": Derived(("total_cost", "costed_orders"), F.try_divide),
                 "repeat_share": Derived(("repeat_orders", "orders"), F.try_divide)},
        dimensions={
            "practice_code": Dimension("registered_practice_code", link="patient_record", missing="unknown"),
            "fiscal_year": Dimension(fiscal_year_start(F.col("order_date"))),
            "bnf_section": Dimension(F.substring("bnf_code", 1, 4), missing="unknown"),
        },
    )


def prescribing_metrics(spark, base=None) -> DataFrame:
    """Prescribing volume, cost and course types per practice, financial year and drug section."""
    return metrics(prescribing_model(as_context(spark, base)),
                   ["orders", "people", "total_cost", "mean_cost", "repeat_orders", "acute_orders"],
                   ["practice_code", "fiscal_year", "bnf_section"])
