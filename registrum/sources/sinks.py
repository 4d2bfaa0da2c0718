"""Writing tables: clustered layouts, row counts from the writing pass, run logs.

Counts are taken with ``DataFrame.observe`` so the numbers come from the same
job that writes the table; nothing is re-read to count it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def clustered(df: DataFrame, cluster_by: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort on ``cluster_by`` so files hold narrow key ranges.

    Parquet min/max statistics then let later scans that filter or join on
    the key skip files.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *cluster_by).sortWithinPartitions(*cluster_by)


def write_with_counts(raw: DataFrame, stage, path: str, name: str,
                      cluster_by: Sequence[str] = (), partition_by: Sequence[str] = (),
                      partitions: int | None = None) -> tuple[int, int]:
    """Stage ``raw`` with ``stage(raw)`` and write it, counting rows in and out.

    Both counts are observed during the single write job.
    """
    seen = Observation(f"{name}_read")
    kept = Observation(f"{name}_written")
    observed_raw = raw.observe(seen, F.count(F.lit(1)).alias("n"))
    out = stage(observed_raw)
    if cluster_by:
        out = clustered(out, cluster_by, partitions)
    # Counted above the range partitioning: its sampling pass runs the plan
    # below the exchange a second time, which would count those rows twice.
    out = out.observe(kept, F.count(F.lit(1)).alias("n"))
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get["n"]), int(kept.get["n"])


RUN_LOG_SCHEMA = "run_id int, table_name string, rows_read bigint, rows_written bigint, logged_at timestamp_ntz"


def append_run_log(spark: SparkSession, log_path: str, run_id: int,
                   counts: dict[str, tuple[int, int]]) -> None:
    """Append one row per table to the run log."""
    now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
    rows = [(run_id, name, read, written, now) for name, (read, written) in counts.items()]
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def write_quarantine(df: DataFrame, path: str, reason: str | None = None) -> None:
    """Write rejected rows (with an optional reason column) to a quarantine folder."""
    out = df if reason is None else df.withColumn("rejection_reason", F.lit(reason))
    out.write.mode("append").parquet(path)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name`` without materialising it."""
    df.createOrReplaceTempView(name)
    return df
