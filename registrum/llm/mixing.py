"""Mixing sources to target weights by systematic sampling.

Documents of a source form one line on which each takes up its expected number
of copies.  A random offset is added once, and a document is emitted once per
whole number its stretch crosses, so a source's copies never stray from their
expectation by more than one.  Documents lie on the line by size, which keeps
the words taken as close to the target as whole documents allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrum.session import job_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target size per source from ``source, source_size`` rows.

    Sources, in code-point order with a missing one last, take the weights in
    turn and share the sum of all sizes.  A share stops at ``max_repeats``
    times the source's size.  Sources reach that stop in order of size per
    weight, so one running sum finds who stops, without rounds of resharing.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
                .withColumn("cap", F.col("source_size") * F.lit(max_repeats)))
    line = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    to_end = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = line.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("weight").over(to_end))
    # The first source on the line that does not stop sets the level for itself and all after it.
    free = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(
        (F.col("cap") / F.col("weight")).alias("at"), "level"))).over(whole)
    return level.select("source", "source_size",
                        F.coalesce(F.least("cap", free["level"] * F.col("weight")), F.col("cap")).alias("target"))


def _offset(seed: int) -> Column:
    """A number from 0 to below 1 that depends on the source and the seed alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0"))), F.lit(1 << 20)) / F.lit(float(1 << 20))


def copies(docs: DataFrame, scratch: str, weights: tuple[float, ...] = WEIGHTS,
           max_repeats: float = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has ``doc_id, text, source``; other columns are ignored.  A
    missing text has size 0, a missing source is a source.  Rows that repeat a
    ``doc_id`` count separately and, if equal in size, may trade places.
    Returns ``doc_id, source, size, source_size, target, copies``.

    Places on a source's line come from sums in two steps: documents are
    grouped by size band and hash, into about as many groups as a group has
    rows, so neither the groups of a large source nor the rows of a group
    gather in one task.  Sizes are written to ``scratch`` once.
    """
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"))
     .withColumns({"band": F.floor(F.log2(F.col("size") + 1.0) * 8).cast("int"),
                   "place": F.xxhash64("doc_id", F.lit(seed))})
     .write.parquet(scratch))
    rows = docs.sparkSession.read.parquet(scratch).withColumn("source_key", F.coalesce("source", F.lit("\0")))
    bands = rows.groupBy("source", "source_key", "band").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(bands.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.select(F.coalesce("source", F.lit("\0")).alias("source_key"), "source_size", "target",
                             rate.alias("rate"), _offset(seed).alias("offset"))
    bits = F.ceil(F.log2(F.col("n").cast("double")) / 2).cast("int")
    bands = bands.select("source_key", "band", bits.alias("bits"))
    # The highest bits of the hash name the group, so groups follow the order of the hash.
    group = F.when(F.col("bits") > 0, F.expr("shiftright(place, 64 - bits)")).otherwise(F.lit(0))
    grouped = rows.join(bands, ["source_key", "band"]).withColumn("part", group)
    key = ["source_key", "band", "part"]
    before = Window.partitionBy("source_key").orderBy("band", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = grouped.groupBy(*key).agg(F.count("*").alias("n")).select(
        *key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inner = Window.partitionBy(*key).orderBy("place", "doc_id", "size")
    rank = F.col("before") + F.row_number().over(inner)
    line = (grouped.join(parts, key).join(targets, "source_key").withColumn("rank", rank))
    crossed = (F.floor(F.col("rank") * F.col("rate") + F.col("offset"))
               - F.floor((F.col("rank") - 1) * F.col("rate") + F.col("offset")))
    return line.select("doc_id", "source", "size", "source_size", "target",
                       F.least(crossed, F.lit(int(max_repeats))).cast("long").alias("copies"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that the mix of all sources takes from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    taken = copies(docs, job_dir(spark, "mixing"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")
