"""Streaming upsert of newly loaded observations into the staged table.

New observation files land in a folder; a Structured Streaming query picks
them up and each micro-batch is merged by id into a versioned target (the
version with the latest load time wins; a delete replaces the stored version
and keeps its flag).  Restarting after a stop resumes from the stream's
checkpoint; a micro-batch replayed after its commit was recorded is skipped,
so no batch is applied twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registrum.operators.incremental import VersionedTable, upsert_latest
from registrum.sources.schemas import OBSERVATION, reading_schema

UPSERT_COLUMNS = ["id", "person_id", "mapped_concept_code", "result_value", "lds_is_deleted",
                  "lds_start_date_time"]


def merge_batch(table: VersionedTable, batch: DataFrame, batch_id: int) -> dict | None:
    """Merge one micro-batch by id; a batch already committed is not applied again."""
    last = table.latest_commit()
    if last is not None and last.get("batch_id") is not None and last["batch_id"] >= batch_id:
        return None
    rows = batch.select(*UPSERT_COLUMNS)
    previous = None
    if last is not None and last.get("cursor"):
        previous = _dt.datetime.fromisoformat(last["cursor"])
    incoming = rows.agg(F.max("lds_start_date_time")).first()[0]
    cursor = max((c for c in (previous, incoming) if c is not None), default=None)
    newest = upsert_latest(None, rows, ["id"], "lds_start_date_time")
    return table.append(newest, ["id"], "lds_start_date_time", cursor=cursor, batch_id=batch_id)


def start_observation_upsert(spark: SparkSession, landing_dir: str, target_root: str,
                             checkpoint_dir: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the streaming merge of files arriving in ``landing_dir`` into ``target_root``.

    ``checkpoint_dir`` must be on storage every executor and the driver share.
    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and merges new files as they land.
    """
    reader = spark.readStream.schema(reading_schema(OBSERVATION))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = VersionedTable(spark, target_root)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(lambda df, batch_id: merge_batch(table, df, batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
