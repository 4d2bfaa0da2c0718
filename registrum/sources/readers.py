"""Readers for source tables and typed lookup files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from registrum.sources.schemas import SOURCES, reading_schema


def read_source(spark: SparkSession, base: str, name: str,
                renames: dict[str, str] | None = None) -> DataFrame:
    """Scan one source table with its declared schema.

    ``base`` is the folder (or URI prefix) holding ``<name>.parquet``.  Column
    pruning and filter pushdown reach the Parquet scan because the result is
    an ordinary lazy scan.
    """
    schema = SOURCES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(reading_schema(schema))
    df = reader.parquet(f"{base.rstrip('/')}/{name}.parquet")
    if renames:
        df = df.withColumnsRenamed(renames)
    return df


def read_lookup(spark: SparkSession, path: str, schema: T.StructType,
                date_format: str | None = None) -> DataFrame:
    """Read a small typed CSV lookup (header row, optional byte-order mark)."""
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    if date_format:
        reader = reader.option("dateFormat", date_format)
    df = reader.schema(schema).csv(path)
    first = df.columns[0]
    if first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df


class SourceTables:
    """Lazy handles on the source tables below one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.base, name)

    @cached_property
    def observation(self) -> DataFrame:
        return self.table("observation")

    @cached_property
    def observation_programme(self) -> DataFrame:
        return self.table("observation_programme")

    @cached_property
    def medication_order(self) -> DataFrame:
        return self.table("medication_order")

    @cached_property
    def medication_statement(self) -> DataFrame:
        return self.table("medication_statement")

    @cached_property
    def patient(self) -> DataFrame:
        return self.table("patient")

    @cached_property
    def patient_person(self) -> DataFrame:
        return self.table("patient_person")

    @cached_property
    def episode_of_care(self) -> DataFrame:
        return self.table("episode_of_care")

    @cached_property
    def patient_address(self) -> DataFrame:
        return self.table("patient_address")

    @cached_property
    def appointment(self) -> DataFrame:
        return self.table("appointment")

    @cached_property
    def apc_spell(self) -> DataFrame:
        return self.table("apc_spell")

    @cached_property
    def waiting_list(self) -> DataFrame:
        return self.table("waiting_list")

    @cached_property
    def codeset(self) -> DataFrame:
        return self.table("codeset")

    @cached_property
    def codeset_programme(self) -> DataFrame:
        return self.table("codeset_programme")

    @cached_property
    def drug_dictionary(self) -> DataFrame:
        return self.table("drug_dictionary")

    @cached_property
    def cohort_rule(self) -> DataFrame:
        return self.table("cohort_rule")

    @cached_property
    def hospital_attendance(self) -> DataFrame:
        return self.table("hospital_attendance")
