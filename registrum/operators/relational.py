"""Reusable relational operators: latest-per-key, live rows, lookups.

"Latest per key" is written as ``row_number() == 1`` over a window with a
total order.  Spark plans that as a ``WindowGroupLimit`` below the shuffle, so
each map task forwards at most one row per key and a hot key cannot flood one
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Column | str


def _as_col(c: Order) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest(df: DataFrame, by: Sequence[str], order: Sequence[Order], k: int = 1,
           rank_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows per ``by`` under ``order``.

    ``order`` is a list of sort expressions, each with its own direction
    (for example ``[F.col("d").desc(), F.col("id").desc()]``); it should be a
    total order so that the result does not depend on partitioning.
    """
    if not by or not order:
        raise ValueError("latest() needs key and order columns")
    w = Window.partitionBy(*by).orderBy(*[_as_col(o) for o in order])
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def latest_version(df: DataFrame, key: str = "id",
                   load_col: str = "lds_start_date_time") -> DataFrame:
    """The most recently loaded version of each record."""
    others = [F.col(c).desc_nulls_last() for c in df.columns if c not in (key, load_col)
              and not str(df.schema[c].dataType).startswith(("ArrayType", "MapType", "BinaryType"))]
    return latest(df, [key], [F.col(load_col).desc_nulls_last(), *others])


def is_live(deleted_col: str = "lds_is_deleted") -> Column:
    """A row is live unless its soft-delete flag is true (NULL counts as live)."""
    return F.coalesce(F.col(deleted_col), F.lit(False)) == F.lit(False)


def live_rows(df: DataFrame, key: str = "id", load_col: str = "lds_start_date_time",
              deleted_col: str = "lds_is_deleted") -> DataFrame:
    """Latest version per key, dropped when that version is soft-deleted."""
    return latest_version(df, key, load_col).filter(is_live(deleted_col))


def left_join_nullable_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key``, with left rows whose key is NULL routed around the join.

    A NULL key never matches, but in a shuffled join every NULL-key row would
    hash to the same reducer; rows without a key are instead appended with
    the right side's columns NULL.
    """
    extra = [f for f in right.schema.fields if f.name != key]
    keyed = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    unkeyed = left.filter(F.col(key).isNull()).withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in extra})
    return keyed.unionByName(unkeyed)


def null_safe_changed(cols: Sequence[str], prev_prefix: str) -> Column:
    """True when any column differs from its ``prev_prefix`` twin (NULL equals NULL)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(c).eqNullSafe(F.col(f"{prev_prefix}{c}"))
    return cond


def rank_by_score(df: DataFrame, score: str, rank_col: str) -> DataFrame:
    """Rank all rows by a score, the greatest first: 1 + the number of rows with a greater one.

    Equal scores share a rank.  Rows are counted per score and a running sum
    over these counts gives the ranks, so the table itself is never sorted;
    only one row per distinct score passes through a single task.
    """
    higher = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n")).select(
        score, (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0))).alias(rank_col))
    return df.join(ranks, score).select(*df.columns, rank_col)
