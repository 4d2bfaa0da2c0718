"""Terminology: matching events to named code clusters.

Code sets are small dictionaries next to the event facts.  They are filtered
to the clusters a job needs, deduplicated to one row per (cluster, code), and
joined on the code.  The join side is bounded by the size of the terminology
(not by the number of events), so Spark's size-based broadcast choice applies
and the event table is never shuffled for this step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.functions.codes import norm_cluster
from registrum.functions.dates import clinical_ts


def cluster_codes(codeset: DataFrame, clusters: Sequence[str] | None = None,
                  suffix: str | None = None) -> DataFrame:
    """Distinct (cluster_id, code) pairs, cluster ids upper-cased.

    ``clusters`` selects by id (case and surrounding spaces ignored); ``None``
    keeps every cluster and an empty list keeps none.  ``suffix`` selects
    clusters whose id ends with it (for example ``_DRUG``).
    """
    cs = codeset.select(norm_cluster(F.col("cluster_id")).alias("cluster_id"), "code")
    if clusters is not None:
        wanted = sorted({c.strip().upper() for c in clusters})
        cs = cs.filter(F.col("cluster_id").isin(wanted) if wanted else F.lit(False))
    if suffix is not None:
        cs = cs.filter(F.col("cluster_id").endswith(suffix.upper()))
    return cs.distinct()


def coded_events(live_obs: DataFrame, codeset: DataFrame,
                 clusters: Sequence[str] | None = None) -> DataFrame:
    """One row per (event, cluster) for live events whose code is in the cluster.

    ``live_obs`` is the output of ``live_observations_full``.  The result keeps
    the staged columns plus ``clinical_ts`` (the full clinical timestamp, with
    1900-01-01 midnight for a missing one) and ``date_recorded``.
    """
    codes = cluster_codes(codeset, clusters)
    return (live_obs.join(codes, live_obs["mapped_concept_code"] == codes["code"])
            .select("id", "person_id", "cluster_id", "mapped_concept_code", "event_date",
                    "clinical_date", "result_value", "unit", "date_recorded",
                    clinical_ts(F.col("clinical_effective_date")).alias("clinical_ts"),
                    "clinical_effective_date", "record_owner_organisation_code",
                    "episodicity_concept_id", "age_at_event", "observation_source_concept_id",
                    "result_unit_code"))


def medication_cluster_orders(staged_orders: DataFrame, codeset: DataFrame,
                              suffix: str = "_DRUG",
                              clusters: Sequence[str] | None = None) -> DataFrame:
    """Dated issues per drug cluster: one row per (order id, cluster)."""
    codes = cluster_codes(codeset, clusters, suffix=suffix)
    return (staged_orders.join(codes, staged_orders["mapped_concept_code"] == codes["code"])
            .select("id", "person_id", "cluster_id", "order_date", "mapped_concept_code")
            .distinct())


def expand_codeset(codeset: DataFrame, history: DataFrame, clusters: Sequence[str],
                   old_col: str = "old_code", new_col: str = "new_code") -> DataFrame:
    """Add retired predecessor codes to selected clusters, one hop.

    For each (cluster, code) of the selected clusters, every ``old`` code that
    ``history`` maps to that ``code`` is added to the same cluster, unless the
    old code already belongs to any selected cluster.  Added rows carry
    ``source = 'history'``; the original rows are kept unchanged.
    """
    base = cluster_codes(codeset, clusters)
    hist = history.select(F.col(old_col).alias("old"), F.col(new_col).alias("new")).distinct()
    candidates = (base.join(hist, base["code"] == hist["new"])
                  .select("cluster_id", F.col("old").alias("code"),
                          F.col("code").alias("successor_code")))
    already = base.select(F.col("code").alias("old_code_seen")).distinct()
    added = (candidates.join(already, candidates["code"] == already["old_code_seen"], "left_anti")
             .withColumn("source", F.lit("history")).distinct())
    kept = base.withColumn("successor_code", F.lit(None).cast("string")) \
        .withColumn("source", F.lit("codeset"))
    return kept.unionByName(added)
