"""Condition prevalence and new cases over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.plans.context import as_context
from registrum.plans.history import EPISODE_CONDITIONS, episode_months, panel_months, registered_months

EVERYONE = "all"


def condition_trends(spark, base=None, first_month: str = "2021-03-01", last_month: str = "2026-02-01") -> DataFrame:
    """Prevalence and incidence of long-term conditions by month and financial year, per practice and overall.

    People are counted once per period and practice, so someone who changes
    practice within a year counts at both but once in the total.  Every
    condition has a row for every period and practice with registered people.
    """
    ctx = as_context(spark, base)
    months = panel_months(first_month, last_month)
    people = registered_months(ctx, months).select("person_id", "month_start", "practice_code")
    cases = (episode_months(ctx, months, tuple(EPISODE_CONDITIONS))
             .groupBy("person_id", "month_start", "condition").agg(F.max("is_new").alias("is_new")))
    keys = ["period", "period_start", "practice_code"]

    def by_period(df: DataFrame) -> DataFrame:
        """Each row for its month and its financial year, at its practice and in the total."""
        year = F.add_months(F.trunc(F.add_months("month_start", -3), "year"), 3)
        periods = F.array(F.struct(F.lit("month").alias("period"), F.col("month_start").alias("period_start")),
                          F.struct(F.lit("fiscal_year").alias("period"), year.alias("period_start")))
        return (df.withColumn("_practice", F.explode(F.array("practice_code", F.lit(EVERYONE)))).drop("practice_code")
                .withColumnRenamed("_practice", "practice_code").select("*", F.inline(periods)).drop("month_start"))

    size = by_period(people).distinct().groupBy(*keys).agg(F.count("*").alias("people"))
    counted = (by_period(people.join(cases, ["person_id", "month_start"]))
               .groupBy(*keys, "condition", "person_id").agg(F.max("is_new").alias("is_new"))
               .groupBy(*keys, "condition").agg(F.count("*").alias("with_condition"), F.count_if("is_new").alias("new_cases")))
    rows = size.withColumn("condition", F.explode(F.array(*[F.lit(c) for c in EPISODE_CONDITIONS])))
    on = [rows[k].eqNullSafe(counted[k]) for k in [*keys, "condition"]]
    found, new = F.coalesce("with_condition", F.lit(0)), F.coalesce("new_cases", F.lit(0))
    return rows.join(counted, on, "left").select(
        *[rows[k] for k in [*keys, "condition"]], "people", found.alias("with_condition"), new.alias("new_cases"),
        (found / F.col("people")).alias("prevalence"), (1000 * new / F.col("people")).alias("incidence"))
