"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, scratch: str) -> DataFrame:
    """Smallest reachable id of every linked node (``node, component``), from ``a, b`` rows.

    Each round first hangs the larger neighbours of a node on its smallest
    one, then the smaller ones, until nothing moves; the number of rounds grows
    with the logarithm of the longest chain.  Every round is written to
    ``scratch``, which cuts lineage and survives lost executors.
    """
    spark = links.sparkSession
    links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(
    ).write.parquet(f"{scratch}/0")
    step, mark = 0, None
    while True:
        now = spark.read.parquet(f"{scratch}/{step}")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark, step = seen, step + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .filter("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", F.col("least").alias("b"))).filter("a != b").distinct())
        small.write.parquet(f"{scratch}/{step}")
    tree = now.groupBy("a").agg(F.min("b").alias("b"))
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        tree.select("b", "b").distinct())
