"""Organisation hierarchy and population attribution.

Organisations arrive with pre-flattened ancestor paths (for example
``ICB01|B2|P21`` for a practice in network P21 of borough B2).  Resolving a
practice's network and borough splits its path, explodes it and joins each
ancestor code back to the organisation table: an equi-join on the code, with
no recursion.  The organisation table is bounded by the number of NHS
organisations, not by patient data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.functions.codes import norm_org
from registrum.plans.context import AS_OF, as_context

PATH_SEPARATOR = "|"


def org_hierarchy_frame(organisations: DataFrame, leaf_type: str = "practice",
                        levels: tuple[str, ...] = ("pcn", "borough", "icb")) -> DataFrame:
    """Each ``leaf_type`` organisation with its ancestor of every type in ``levels``.

    ``organisations`` holds ``org_code``, ``org_name``, ``org_type`` and
    ``ancestor_path`` (ancestor codes from the root down, separated by ``|``,
    empty for a root).  A leaf without an ancestor of some type gets NULLs
    there; ``depth`` is the number of ancestors.
    """
    orgs = organisations.select(norm_org(F.col("org_code")).alias("org_code"), "org_name",
                                F.lower(F.trim("org_type")).alias("org_type"), "ancestor_path")
    leaves = orgs.filter(F.col("org_type") == leaf_type.lower())
    path = F.filter(F.split(F.coalesce(F.col("ancestor_path"), F.lit("")), r"\|"),
                    lambda s: F.length(F.trim(s)) > 0)
    exploded = leaves.select(F.col("org_code").alias("practice_code"),
                             F.col("org_name").alias("practice_name"),
                             F.size(path).alias("depth"),
                             F.explode_outer(path).alias("ancestor_code"))
    anc = orgs.select(F.col("org_code").alias("ancestor_code"),
                      F.col("org_name").alias("ancestor_name"),
                      F.col("org_type").alias("ancestor_type"))
    joined = exploded.withColumn("ancestor_code", norm_org(F.col("ancestor_code"))) \
        .join(anc, "ancestor_code", "left")
    aggs = []
    for lvl in levels:
        hit = F.col("ancestor_type") == lvl
        aggs += [F.max(F.when(hit, F.col("ancestor_code"))).alias(f"{lvl}_code"),
                 F.max(F.when(hit, F.col("ancestor_name"))).alias(f"{lvl}_name")]
    return joined.groupBy("practice_code", "practice_name", "depth").agg(*aggs)


def attribute_population_frame(registrations: DataFrame, geography: DataFrame,
                               practice_boroughs: DataFrame, lsoa_boroughs: DataFrame,
                               as_of: str = AS_OF) -> DataFrame:
    """One row per person and borough they are registered or resident in.

    ``registrations`` are clean registrations (``person_id``, ``practice_code``,
    ``start_date``, ``end_date``); a person counts as registered in a borough
    when a registration covering ``as_of`` is with one of its practices.
    ``geography`` gives each person's current ``lsoa_code``; residence is the
    borough of that small area.  ``practice_boroughs`` maps ``practice_code``
    to ``borough`` and ``lsoa_boroughs`` maps ``lsoa_code`` to ``borough``;
    both are small lookups.  The area is the union of the boroughs listed, so
    ``is_registered_in_area`` and ``is_resident_in_area`` hold for every row
    of a person registered or resident anywhere in it.
    """
    from registrum.plans.identity import current_registrations

    pb = practice_boroughs.select(norm_org(F.col("practice_code")).alias("practice_code"),
                                  "borough").filter(F.col("borough").isNotNull()).distinct()
    lb = lsoa_boroughs.select("lsoa_code", "borough").filter(F.col("borough").isNotNull()).distinct()
    reg = (current_registrations(registrations, as_of)
           .select("person_id", norm_org(F.col("practice_code")).alias("practice_code"))
           .join(pb, "practice_code")
           .select("person_id", "borough", F.lit(True).alias("registered"), F.lit(False).alias("resident")))
    res = (geography.filter(F.col("lsoa_code").isNotNull()).select("person_id", "lsoa_code")
           .join(lb, "lsoa_code")
           .select("person_id", "borough", F.lit(False).alias("registered"), F.lit(True).alias("resident")))
    both = reg.unionByName(res).groupBy("person_id", "borough").agg(
        F.bool_or("registered").alias("is_registered_in_borough"),
        F.bool_or("resident").alias("is_resident_in_borough"))
    per_person = both.groupBy("person_id").agg(
        F.bool_or("is_registered_in_borough").alias("is_registered_in_area"),
        F.bool_or("is_resident_in_borough").alias("is_resident_in_area"))
    return both.join(per_person, "person_id")


def attribute_population(spark, base, practice_boroughs: DataFrame, lsoa_boroughs: DataFrame,
                         as_of: str = AS_OF) -> DataFrame:
    """Registered and resident attribution of everyone in the source tables."""
    from registrum.plans.identity import person_geography, registrations

    ctx = as_context(spark, base)
    return attribute_population_frame(registrations(ctx), person_geography(ctx),
                                      practice_boroughs, lsoa_boroughs, as_of)
