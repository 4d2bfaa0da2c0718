"""Per-run context: the source tables plus shared derived frames.

A job builds one lazy plan.  Shared inputs (live observations, demographics,
registrations, ...) are defined once here so that every job derives them the
same way.

Jobs that combine many registers and measures read the coded events dozens of
times.  Because each reader prunes different columns, Spark cannot reuse one
scan for all of them, and every reader would scan the largest table and
repeat its deduplication shuffle.  So the frames that may be read repeatedly
(coded events for the whole code set, staged orders, linked patient records)
are defined once per job.  They stay lazy: nothing is cached in the session,
so a later job always sees the files as they are then, and Spark reuses equal
exchanges within a query.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.operators import terminology
from registrum.sources import staging
from registrum.sources.readers import SourceTables

AS_OF = "2026-03-31"


class Context:
    """Source tables below ``base`` and the frames derived from them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.t = SourceTables(spark, base)
        self._memo: dict = {}

    def memo(self, key, build):
        """Build a shared frame once per job; later requests reuse the same DataFrame."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def shared(self, name: str, build) -> DataFrame:
        """A frame defined once per job."""
        return self.memo(("shared", name), build)

    @cached_property
    def live_obs(self) -> DataFrame:
        return staging.live_observations_full(self.t.observation)

    @cached_property
    def live_programme(self) -> DataFrame:
        return staging.live_observations_full(self.t.observation_programme)

    @property
    def coded_all(self) -> DataFrame:
        """Live events matched to every cluster of the code set."""
        return self.shared("coded_all", lambda: terminology.coded_events(
            self.live_obs, self.t.codeset, None))

    @property
    def coded_programme(self) -> DataFrame:
        """Live events of the programme feed, matched to every cluster of its own code set."""
        return self.shared("coded_programme", lambda: terminology.coded_events(
            self.live_programme, self.t.codeset_programme, None))

    def codes(self, programmes: bool = False) -> DataFrame:
        """The code set, with that of the programme feed if asked for."""
        return self.t.codeset.unionByName(self.t.codeset_programme) if programmes else self.t.codeset

    def coded(self, clusters: Sequence[str] | None = None, programmes: bool = False) -> DataFrame:
        """Live events of the given clusters (all by default), with the programme feed if asked for."""
        coded = self.coded_all.unionByName(self.coded_programme) if programmes else self.coded_all
        if clusters is None:
            return coded
        wanted = sorted({c.strip().upper() for c in clusters})
        if not wanted:
            return coded.filter(F.lit(False))
        return coded.filter(F.col("cluster_id").isin(wanted))

    @property
    def staged_orders(self) -> DataFrame:
        return self.shared("staged_orders", lambda: staging.stage_medication_orders(
            self.t.medication_order, self.t.medication_statement, self.t.drug_dictionary))

    def drug_orders(self, clusters: Sequence[str] | None = None, programmes: bool = False) -> DataFrame:
        return terminology.medication_cluster_orders(self.staged_orders, self.codes(programmes),
                                                     clusters=clusters)

    @property
    def patient_records(self) -> DataFrame:
        return self.shared("patient_records", lambda: staging.patient_records_by_person(
            self.t.patient, self.t.patient_person))

    @cached_property
    def sk_person(self) -> DataFrame:
        return staging.sk_to_person(self.t.patient, self.t.patient_person)

    @cached_property
    def spells(self) -> DataFrame:
        return staging.distinct_spells(self.t.apc_spell)

    @cached_property
    def person_spells(self) -> DataFrame:
        return self.spells.join(self.sk_person, "sk_patient_id")

    @cached_property
    def live_appointments(self) -> DataFrame:
        return staging.live_appointments(self.t.appointment)


def as_context(source: SparkSession | Context, base: str | None) -> Context:
    """Accept either a session and a folder, or an existing context."""
    if isinstance(source, Context):
        return source
    if base is None:
        raise ValueError("a folder of source tables is required")
    return Context(source, base)
