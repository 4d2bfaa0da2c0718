"""Incremental state: upserts with a cursor, type-2 history, day-grain history.

``VersionedTable`` keeps a table as Parquet parts listed by a commit record that
is written after the data.  A run adds a part with the rows that are new or
changed and leaves all other files as they are; readers see the newest row of
each key.  A run that stops before its commit leaves nothing visible, and
repeating a run reproduces the same state, so a restart repeats no work twice.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrum.operators.relational import latest, null_safe_changed


MOST_PARTS = 32


class VersionedTable:
    """A table stored below ``root`` as Parquet parts; the latest commit lists those that count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list[dict]:
        try:
            rows = self.spark.read.json(f"{self.root}/_commits").collect()
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((json.loads(r["record"]) for r in rows), key=lambda c: c["version"])

    def latest_commit(self) -> dict | None:
        commits = self._commits()
        return commits[-1] if commits else None

    def read(self) -> DataFrame | None:
        """The rows of the latest commit; of those that share its key, the newest."""
        c = self.latest_commit()
        if c is None:
            return None
        rows = self.spark.read.parquet(*c["paths"])
        return upsert_latest(None, rows, c["key"], c["newest"]) if c["key"] and len(c["paths"]) > 1 else rows

    def _write(self, df: DataFrame, kept: list[str], key: Sequence[str], newest: str | None, cursor, batch_id,
               version: int) -> dict:
        path = f"{self.root}/part={version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        record = {"version": version, "paths": [*kept, path], "key": list(key), "newest": newest,
                  "cursor": None if cursor is None else str(cursor), "batch_id": batch_id}
        (self.spark.createDataFrame([(json.dumps(record),)], "record string")
         .coalesce(1).write.mode("append").json(f"{self.root}/_commits"))
        return record

    def commit(self, df: DataFrame, cursor=None, batch_id: int | None = None) -> dict:
        """Replace the whole table by ``df``.

        ``batch_id`` records which streaming micro-batch produced the version,
        so a batch replayed after a restart can be recognised and skipped.
        """
        last = self.latest_commit()
        return self._write(df, [], (), None, cursor, batch_id, 1 if last is None else last["version"] + 1)

    def append(self, df: DataFrame, key: Sequence[str] = (), newest: str | None = None, cursor=None,
               batch_id: int | None = None, most_parts: int = MOST_PARTS) -> dict:
        """Add the rows of ``df`` as one part; files already stored stay as they are.

        With a ``key``, of the rows that share it the one with the greatest
        ``newest`` counts, so changed rows replace stored ones.  Every
        ``most_parts`` parts the table is merged into one, which also drops
        replaced rows and keeps files from piling up.
        """
        last = self.latest_commit()
        if last is None:
            return self._write(df, [], key, newest, cursor, batch_id, 1)
        record = self._write(df, last["paths"], key, newest, cursor, batch_id, last["version"] + 1)
        if len(record["paths"]) <= most_parts:
            return record
        return self._write(self.read(), [], key, newest, cursor, batch_id, record["version"] + 1)


def upsert_latest(target: DataFrame | None, new_rows: DataFrame, key: Sequence[str],
                  order_col: str) -> DataFrame:
    """Merge ``new_rows`` into ``target``: per key, the row with the greatest ``order_col``.

    Deleted versions replace stored ones like any other version; keys missing
    from ``new_rows`` are left as stored.  Re-applying the same rows gives the
    same result.
    """
    both = new_rows if target is None else target.unionByName(new_rows)
    others = [F.col(c).desc_nulls_last() for c in both.columns
              if c not in (*key, order_col)
              and not str(both.schema[c].dataType).startswith(("Array", "Map", "Binary"))]
    return latest(both, list(key), [F.col(order_col).desc(), *others])


def incremental_upsert(table: VersionedTable, source: DataFrame, key: Sequence[str],
                       cursor_col: str, upper_bound=None) -> dict:
    """One incremental run: read the cursor and add the rows loaded at or after it.

    Rows whose load time equals the stored cursor are read again, so late rows
    with an equal load time are not missed; readers see the newest row per key,
    so repeated ones change nothing.  ``upper_bound`` (exclusive) limits the
    rows the run may see.
    """
    last = table.latest_commit()
    rows = source if upper_bound is None else source.filter(F.col(cursor_col) < F.lit(upper_bound))
    cursor = _dt.datetime.fromisoformat(last["cursor"]) if last and last["cursor"] else None
    if cursor is not None:
        rows = rows.filter(F.col(cursor_col) >= F.lit(cursor))
    # The new cursor comes from a filtered scan of one column.
    incoming = rows.agg(F.max(cursor_col)).first()[0]
    new_cursor = max((c for c in (cursor, incoming) if c is not None), default=None)
    return table.append(upsert_latest(None, rows, key, cursor_col), key, cursor_col, cursor=new_cursor)


def scd2_from_snapshots(snapshots: DataFrame, key: str, run_col: str,
                        tracked: Sequence[str]) -> DataFrame:
    """Type-2 history from a series of dated snapshots, in one pass.

    ``snapshots`` holds one state per (key, run date) on the dates the key was
    seen to change or reload.  A version opens when a key first appears or a
    tracked column differs (NULL equals NULL) from the previous state, and
    closes on the date the next version opens.
    """
    w = Window.partitionBy(key).orderBy(run_col)
    prev = snapshots.select(key, run_col, *tracked,
                            *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
                            F.lag(run_col).over(w).alias("_prev_run"))
    opened = prev.filter(F.col("_prev_run").isNull() | null_safe_changed(tracked, "_prev_"))
    return opened.select(key, F.col(run_col).alias("valid_from"),
                         F.lead(run_col).over(Window.partitionBy(key).orderBy(run_col))
                         .alias("valid_to"), *tracked)


def scd2_append(history: DataFrame | None, snapshots: DataFrame, key: str, run_col: str,
                tracked: Sequence[str]) -> DataFrame:
    """Append a batch of snapshot runs to a type-2 history in one pass and return the whole history.

    ``snapshots`` holds the states of runs after the last stored run (one row
    per key and run date on which the key was loaded).
    """
    if history is None:
        return scd2_from_snapshots(snapshots, key, run_col, tracked)
    changed = scd2_changes(history, snapshots, key, run_col, tracked)
    same = history.select(key, "valid_from", "valid_to", *tracked).join(changed, [key, "valid_from"], "left_anti")
    return same.select(*changed.columns).unionByName(changed)


def scd2_changes(history: DataFrame, snapshots: DataFrame, key: str, run_col: str,
                 tracked: Sequence[str]) -> DataFrame:
    """The versions that a batch of later snapshot runs opens or closes.

    Each loaded key's open version joins the new runs as the first state of its
    series, so a change closes it at the run date that changed it.  Versions
    that stay as they are stored are not returned.
    """
    stored = history.filter(F.col("valid_to").isNull()).join(snapshots.select(key).distinct(), key, "left_semi")
    series = stored.select(key, F.col("valid_from").alias(run_col), *tracked).unionByName(
        snapshots.select(key, run_col, *tracked))
    versions = scd2_from_snapshots(series, key, run_col, tracked)
    kept = stored.select(key, "valid_from", F.lit(True).alias("_open"))
    return versions.join(kept, [key, "valid_from"], "left").filter(
        F.col("_open").isNull() | F.col("valid_to").isNotNull()).drop("_open")


def _apply_snapshot(history: DataFrame, current: DataFrame, key: str, tracked: Sequence[str],
                    open_at, close_at) -> DataFrame:
    """Compare open versions with the current state and open or close versions."""
    cur = current.select(key, *tracked).withColumn("_in_current", F.lit(True))
    is_open = F.col("valid_to").isNull()
    closed = history.filter(~is_open)
    opened = history.filter(is_open).withColumn("_in_history", F.lit(True))
    j = opened.alias("o").join(cur.alias("c"), key, "full")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"c.{c}"))
    in_o = F.coalesce(F.col("_in_history"), F.lit(False))
    in_c = F.coalesce(F.col("_in_current"), F.lit(False))
    unchanged = in_o & in_c & same
    old_cols = [F.col(f"o.{c}").alias(c) for c in tracked]
    keep = j.filter(unchanged).select(key, "o.valid_from", "o.valid_to", *old_cols)
    close = j.filter(in_o & ~unchanged).select(key, "o.valid_from", close_at.alias("valid_to"),
                                               *old_cols)
    new = j.filter(in_c & ~unchanged).select(
        key, open_at.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        *[F.col(f"c.{c}").alias(c) for c in tracked])
    return closed.unionByName(keep).unionByName(close).unionByName(new)


def daily_history(history: DataFrame | None, current: DataFrame, key: str, run_date,
                  tracked: Sequence[str]) -> DataFrame:
    """Day-grain history: changed rows close at yesterday; a version opened today is overwritten.

    Intervals are closed; NULL ``valid_to`` marks the open version.  Re-running
    the same day with the same input gives the same table.
    """
    run = F.lit(run_date).cast("date")
    yesterday = F.date_sub(run, 1)
    if history is None:
        return current.select(key, run.alias("valid_from"),
                              F.lit(None).cast("date").alias("valid_to"), *tracked)
    hist = (history.select(key, "valid_from", "valid_to", *tracked)
            .filter(F.col("valid_from") < run)
            .withColumn("valid_to", F.when(F.col("valid_to") < yesterday, F.col("valid_to"))))
    return _apply_snapshot(hist, current, key, tracked, open_at=run, close_at=yesterday)


def append_periods(spark: SparkSession, table: VersionedTable, build, period_col: str,
                   periods: Sequence, full_refresh: bool = False) -> dict:
    """Add only periods after the last stored one; fail on a schema change.

    ``build(periods)`` returns the rows of the given periods.  Files of stored
    periods are not touched, and without new periods nothing is written.  A
    full refresh rebuilds every period (repairing late data).
    """
    current = None if full_refresh else table.read()
    todo = list(periods)
    if current is not None:
        last = current.agg(F.max(period_col)).first()[0]
        todo = [p for p in periods if last is None or p > last]
        if not todo:
            return table.latest_commit()
    new = build(todo)
    if current is not None:
        if [(f.name, f.dataType) for f in current.schema.fields] != \
                [(f.name, f.dataType) for f in new.schema.fields]:
            raise ValueError("schema of the new periods differs from the stored table")
    return table.append(new) if current is not None else table.commit(new)
