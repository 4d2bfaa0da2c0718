"""A Merkle manifest: one root digest for a dataset, a proof for each row, and versions for changed rows.

Rows are leaves.  Every three consecutive nodes become their parent, first
within each group of rows and then across the groups.  Nodes are worked on in
aligned blocks of 3^7: a task builds the levels inside its block, and the tops
of all blocks are the nodes of the next phase, so no task holds more than a
block however large the table is.

Trees are persistent.  A changed leaf makes a new version of its block that
copies only the nodes above the leaf and shares all others; the version goes on
through the levels above the block to a root of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrum.session import job_dir

ARITY = 3
HEIGHT = 7
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<before:string,after:string>>"
_ARROW_STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def _parent(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


@dataclass
class Block:
    """The levels of a subtree, from its leaves up; never changed once built."""

    levels: list[list[str]]

    @classmethod
    def build(cls, leaves: list[str], height: int | None) -> Block:
        """Without a ``height`` the subtree is a tree of its own and ends at one node."""
        levels = [leaves]
        while len(levels[-1]) > 1 if height is None else len(levels) <= height:
            last = levels[-1]
            levels.append([_parent(last[i:i + ARITY]) for i in range(0, len(last), ARITY)])
        return cls(levels)

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, leaf: int) -> list[dict[str, str]]:
        """Digests before and after the node on the way up from a leaf, level by level."""
        steps = []
        for level in self.levels[:-1]:
            first = leaf - leaf % ARITY
            steps.append({"before": "".join(level[first:leaf]), "after": "".join(level[leaf + 1:first + ARITY])})
            leaf //= ARITY
        return steps


def climb(node: str, steps: list[dict[str, str]]) -> list[str]:
    """The nodes above ``node`` in the version that has it, one copy per level; all others are shared."""
    copies = []
    for step in steps:
        node = _parent([step["before"], node, step["after"]])
        copies.append(node)
    return copies


def leaf_digest(values: dict[str, Column]) -> Column:
    """SHA-256 of the values in order: each is its length in bytes, a colon and its text, or ``-`` if missing."""
    parts = [F.coalesce(F.concat(F.octet_length(x.cast("string")).cast("string"), F.lit(":"), x.cast("string")),
                        F.lit("-")) for x in values.values()]
    return F.sha2(F.concat(*parts), 256)


def _in_order(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Number the rows of each ``family`` from 0 by ``order``; adds ``position`` and ``total``, the family's rows."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(parts, "family", order[0]).sortWithinPartitions("family", *order)
     .withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}).write.parquet(folder))
    rows = rows.sparkSession.read.parquet(folder)
    runs = rows.groupBy("family", "part").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    family = Window.partitionBy("family")
    before = family.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("family", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("n").over(family).alias("total"))
    return rows.join(runs, ["family", "part"]).withColumn("position", F.col("line") + F.col("shift")).drop(
        "part", "line", "shift")


def _rows(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[tuple[dict, Block]]:
    """Each block row and its subtree, one at a time."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, Block.build([x["digest"] for x in row["nodes"]], None if row["blocks"] == 1 else height)


def _blocks(nodes: DataFrame, folder: str, height: int) -> DataFrame:
    """One row per aligned block of numbered nodes, with the nodes in order and the number of blocks."""
    rest = [x for x in nodes.columns if x not in ("family", "position", "total")]
    (nodes.groupBy("family", F.floor(F.col("position") / ARITY ** height).alias("block"))
     .agg(F.array_sort(F.collect_list(F.struct("position", *rest))).alias("nodes"), F.first("total").alias("total"))
     .withColumn("blocks", F.ceil(F.col("total") / ARITY ** height)).drop("total").write.parquet(folder))
    return nodes.sparkSession.read.parquet(folder)


def _tops(blocks: DataFrame, height: int) -> DataFrame:
    """The top of each block as a node of the next phase."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tree in _rows(batches, height):
            yield pa.RecordBatch.from_pylist([{"family": row["family"], "position": row["block"], "digest": tree.top,
                                               "total": row["blocks"]}])

    return blocks.mapInArrow(run, "family string, position long, digest string, total long")


def _steps(blocks: DataFrame, above: DataFrame, key: str, height: int) -> DataFrame:
    """The whole way up from each node, by its ``key``; ``above`` has the way up from each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tree in _rows(batches, height):
            yield pa.RecordBatch.from_pylist([{"family": row["family"], "key": x[key],
                                               "steps": tree.siblings(i) + row["steps"]}
                                              for i, x in enumerate(row["nodes"])], schema)

    kind = "string" if key == "name" else "long"
    schema = pa.schema([("family", pa.string()), ("key", pa.string() if key == "name" else pa.int64()),
                        ("steps", _ARROW_STEPS)])
    return blocks.join(above, ["family", "block"]).mapInArrow(run, f"family string, key {kind}, steps {_STEPS}")


def _grow(blocks: DataFrame, folder: str, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all phases from the given ones up, and the root of each family."""
    phases = [blocks]
    while (phases[-1].agg(F.max("blocks")).head()[0] or 0) > 1:
        phases.append(_blocks(_tops(phases[-1], height), f"{folder}/{len(phases)}", height))
    return phases, _tops(phases[-1], height).select("family", F.col("digest").alias("root"))


def _ways(phases: list[DataFrame], height: int) -> DataFrame:
    """The way up from each block of the first phase."""
    above = phases[-1].select("family", "block", F.array().cast(_STEPS).alias("steps"))
    for blocks in reversed(phases[1:]):
        above = _steps(blocks, above, "position", height).withColumnRenamed("key", "block")
    return above


def build(docs: DataFrame, scratch: str, columns: tuple[str, ...] = COLUMNS, key: str = "doc_id",
          group: str = "source", changed: dict[str, Column] | None = None,
          height: int = HEIGHT) -> DataFrame:
    """Digests and proof of each row of ``docs``.

    Groups (a missing one first) are ordered by their bytes and rows within a
    group by ``key``, missing keys first and equal ones by digest.  ``changed``
    gives new values of some columns; rows where they differ get a version.
    Returns ``key, leaf, subroot`` (of the group)``, root, steps`` (siblings
    before and after the node, level by level up to the root), ``copies``, the
    nodes above the leaf that the row's version does not share (none if its
    leaf stays), and ``folded``, the root as recomputed from the row's latest
    leaf and the siblings.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    values = {x: F.col(x) for x in columns}
    leaf = leaf_digest(values)
    differs = F.lit(False)
    for name, value in (changed or {}).items():
        differs = differs | ~value.eqNullSafe(F.col(name))
    family = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    docs.select(F.col(key).cast("long").alias("key"), family.alias("family"), leaf.alias("digest"),
                F.when(differs, leaf_digest(values | (changed or {}))).alias("version")).write.parquet(f"{scratch}/leaves")
    leaves = spark.read.parquet(f"{scratch}/leaves")
    placed = _in_order(leaves, ["key", "digest", "version"], f"{scratch}/ordered")
    phases, subroots = _grow(_blocks(placed, f"{scratch}/blocks", height), f"{scratch}/phases", height)
    subroots.write.parquet(f"{scratch}/subroots")
    subroots = spark.read.parquet(f"{scratch}/subroots")
    groups = subroots.select(F.lit("").alias("family"), F.col("family").alias("name"), F.col("root").alias("digest"))
    placed = _in_order(groups, ["name", "digest"], f"{scratch}/groups")
    upper, root = _grow(_blocks(placed, f"{scratch}/group_blocks", height), f"{scratch}/group_phases", height)
    root = (root.head() or {"root": None})["root"]
    last = _steps(upper[0], _ways(upper, height), "name", height).select(F.col("key").alias("family"),
                                                                         F.col("steps").alias("last"))
    above = (_ways(phases, height).join(last, "family").join(subroots.withColumnRenamed("root", "subroot"), "family")
             .select("family", "block", F.concat("steps", "last").alias("steps"), "subroot"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, tree in _rows(batches, height):
            out = []
            for i, node in enumerate(row["nodes"]):
                steps, version = tree.siblings(i) + row["steps"], node["version"] or node["digest"]
                above = climb(version, steps)
                out.append({"key": node["key"], "leaf": node["digest"], "subroot": row["subroot"], "root": root,
                            "steps": steps, "copies": above if version != node["digest"] else [],
                            "folded": [version, *above][-1]})
            yield pa.RecordBatch.from_pylist(out, schema)

    texts = [(x, pa.string()) for x in ("leaf", "subroot", "root")]
    schema = pa.schema([("key", pa.int64()), *texts, ("steps", _ARROW_STEPS),
                        ("copies", pa.list_(pa.string())), ("folded", pa.string())])
    found = phases[0].join(above, ["family", "block"]).mapInArrow(
        run, f"key long, leaf string, subroot string, root string, steps {_STEPS}, copies array<string>, folded string")
    return found.withColumnRenamed("key", key)


def verify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of each document, and whether it still holds after line breaks were taken out of every other one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    half = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    joined = F.when(half, F.translate("text", "\n", "")).otherwise(F.col("text"))
    found = build(docs, job_dir(spark, "manifest"), changed={"text": joined})
    siblings = F.array_join(F.transform("steps", lambda x: F.concat(x["before"], x["after"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))
