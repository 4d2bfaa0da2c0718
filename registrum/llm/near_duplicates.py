"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles.  Each of its registers holds the
least of one hash over the set, cut to an exponentially spaced scale that fits
a byte; registers of a union are the greater of two.  Documents that agree on a
band of registers are compared by the likelihood of their joint similarity, and
what may be similar enough meets once more to be confirmed on full shingle
sets.

Copies with the same shingles are one node throughout.  Large buckets are cut
into blocks and every two blocks meet in a task, so no bucket has to fit into
one; only links that join two groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm import row_keys, texts
from registrum.operators.components import connected_components
from registrum.session import job_dir

SHINGLE = 5
PERCENT = 85
BANDS, ROWS = 32, 5
BASE = 1.1
SLACK = 0.2
BLOCK = 2048

_RANDOM = np.random.default_rng(11)
_FLIP = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_TIMES = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def shingle_sets(part: texts.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending within a text, and the bounds between texts.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    part = part.lower()
    words = texts.find_words(part)
    hashes, rows = texts.hash_spans(part.data, words.starts, words.ends), words.rows()
    begins = texts.run_starts(words, SHINGLE)
    out, own = texts.runs(hashes, SHINGLE)[begins], rows[begins]
    for row in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE)):
        few = hashes[words.bounds[row]:words.bounds[row + 1]]
        out, own = np.append(out, texts.runs(few, len(few)) + np.uint64(len(few))), np.append(own, row)
    order = np.lexsort([out, own])
    out, own = out[order], own[order]
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != out[:-1]) | (own[1:] != own[:-1])
    return out[keep], np.searchsorted(own[keep], np.arange(part.rows + 1))


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The registers of each set, one byte each; zeros for an empty set."""
    out = np.zeros((len(bounds) - 1, BANDS * ROWS), np.uint8)
    some = np.flatnonzero(np.diff(bounds))
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    work = np.empty_like(short)
    for i in range(BANDS * ROWS if len(some) else 0):
        np.bitwise_xor(short, _FLIP[i], out=work)
        np.multiply(work, _TIMES[i], out=work)
        least = np.minimum.reduceat(work, bounds[some]).astype(float)
        scaled = 1 - np.log(-np.log1p(-(least + 0.5) / 2.0 ** 32)) / np.log(BASE)
        out[some, i] = np.clip(np.floor(scaled), 0, 255)
    return out


def _chance(x: np.ndarray) -> np.ndarray:
    """Chance that a register is greater, for the share of elements only its own set has."""
    return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)


def may_reach(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Whether the likeliest similarity of a set with others is ``least`` or more.

    The likelihood has one peak, so its slope at ``least`` tells on which side
    the peak lies.
    """
    more, less = (others < one).sum(axis=1), (others > one).sum(axis=1)
    same = others.shape[1] - more - less
    u = size / (size + sizes)
    v, step = 1 - u, 1e-4

    def likelihood(j: float) -> np.ndarray:
        p, q = _chance(np.maximum(u - v * j, 1e-9)), _chance(np.maximum(v - u * j, 1e-9))
        return more * np.log(p) + less * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-9))

    fits = np.minimum(size, sizes) >= (least - 2 * step) * np.maximum(size, sizes)
    return fits & (likelihood(least + step) >= likelihood(least - step))


def _grow(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join what belongs together: each member is compared only with those not yet reached."""
    left, out = np.arange(count), []
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            hit = near(at, left)
            out += [(at, int(x)) for x in left[hit]]
            queue += left[hit].tolist()
            left = left[~hit]
    return out


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal ``bucket``; they arrive side by side."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        names = batch["bucket"].to_numpy()
        edges = np.flatnonzero(np.diff(names)) + 1
        for low, high in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)], strict=True):
            piece = batch.slice(low, high - low)
            if held and held[0]["bucket"][0] != piece["bucket"][0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(piece)
    if held:
        yield pa.Table.from_batches(held)


def _links(table: pa.Table, found: list[tuple[int, int]]) -> pa.RecordBatch:
    ids = table["node"].to_numpy()
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def _in_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Cut rows of a key with many nodes into blocks and bring every two blocks together as one ``bucket``."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    pairs = F.transform(F.sequence(F.lit(0), (blocks - 1).cast("int")), lambda x: F.xxhash64(
        key, F.least(x.cast("long"), own), F.greatest(x.cast("long"), own)))
    return rows.join(sizes, key).select(F.explode(pairs).alias("bucket"), "node")


def _meet(rows: DataFrame, task, partitions: int) -> DataFrame:
    return (rows.repartition(partitions, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(task, "a long, b long"))


def likely_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between nodes of a bucket whose registers allow the similarity, less some slack."""
    for table in _groups(batches):
        grid = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint8).reshape(len(table), -1)
        sizes = table["n_shingles"].to_numpy()
        yield _links(table, _grow(len(table), lambda at, left, g=grid, n=sizes: may_reach(
            g[at], n[at], g[left], n[left], percent / 100 - SLACK)))


def true_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between nodes of a bucket that are similar enough by their full shingle sets."""
    for table in _groups(batches):
        sets = [np.frombuffer(x, "<u8") for x in table["shingles"].to_pylist()]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, kind, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        holders = owner[np.argsort(kind, kind="stable")]
        first, bounds = np.cumsum(count) - count, np.concatenate([[0], np.cumsum(sizes)])

        def near(at: int, left: np.ndarray) -> np.ndarray:
            own = kind[bounds[at]:bounds[at + 1]]
            n = count[own]
            places = np.arange(n.sum()) + np.repeat(first[own] - (np.cumsum(n) - n), n)
            shared = np.bincount(holders[places], minlength=len(sets))[left]
            return 100 * shared >= percent * (sizes[at] + sizes[left] - shared)

        yield _links(table, _grow(len(sets), near))


def near_duplicates(docs: DataFrame, scratch: str, percent: int = PERCENT) -> DataFrame:
    """Shingles, component and verdict of each ``doc_id, text`` row.

    Components join documents of at least ``percent`` shingle similarity and bear
    their smallest ``doc_id``; only that document is kept.  Missing and empty
    texts have no shingles and stand alone.  Where ids are missing or repeated,
    every row counts as a document of its own: just one of a component is
    kept, one with an id if there is any.
    """
    spark = docs.sparkSession
    rows, key = row_keys.keyed(docs.select("doc_id", "text"), f"{scratch}/keyed")
    if key != "doc_id":
        found = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), f"{scratch}/rows", percent)
        names = rows.select(F.col(key).alias("row"), F.col("doc_id").cast("long").alias("name"))
        first = names.select(F.col("row").alias("component_id"), F.col("name").alias("first"))
        return found.withColumnRenamed("doc_id", "row").join(names, "row").join(first, "component_id").select(
            F.col("name").alias("doc_id"), "n_shingles", F.col("first").alias("component_id"), "kept")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch["text"], 1 << 20):
                hashes, bounds = shingle_sets(part)
                some, sizes = np.flatnonzero(np.diff(bounds)), np.diff(bounds)
                name = np.zeros((2, part.rows), np.uint64)
                if len(some):
                    name[0, some] = np.add.reduceat(texts.mix(hashes), bounds[some])
                    name[1, some] = np.bitwise_xor.reduceat(texts.mix(hashes + np.uint64(1)), bounds[some])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, part.rows), pa.array(sizes), *map(pa.array, name.view(np.int64)),
                     pa.array([x.tobytes() for x in registers(hashes, bounds)], pa.binary())],
                    ["doc_id", "n_shingles", "sum", "xor", "registers"])

    plain.mapInArrow(sketch, "doc_id long, n_shingles long, sum long, xor long, registers binary").write.parquet(
        f"{scratch}/sketches")
    sketches = spark.read.parquet(f"{scratch}/sketches")
    same = ["n_shingles", "sum", "xor"]
    (sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("doc_id", "registers")).alias("first"))
     .select(*same, F.col("first.doc_id").alias("node"), "first.registers").write.parquet(f"{scratch}/nodes"))
    nodes = spark.read.parquet(f"{scratch}/nodes")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("registers", i * ROWS + 1, F.lit(ROWS))))
    banded = nodes.select("node", F.explode(bands).alias("band"))
    rows = _in_blocks(banded, "band").join(nodes.select("node", "registers", "n_shingles"), "node")
    likely = connected_components(_meet(rows, lambda x: likely_links(x, percent), partitions), f"{scratch}/likely")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch["text"]):
                hashes, bounds = shingle_sets(part)
                sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                own = slice(part.first, part.first + part.rows)
                yield pa.RecordBatch.from_arrays([batch["bucket"][own], batch["node"][own], pa.array(sets, pa.binary())],
                                                 ["bucket", "node", "shingles"])

    # Texts move once, to the few rows that name their buckets, and the plan is the same at every size.
    wanted = plain.withColumnRenamed("doc_id", "node").join(_in_blocks(likely, "component").hint("merge"), "node")
    sets = wanted.mapInArrow(collect, "bucket long, node long, shingles binary")
    true = _meet(sets, lambda x: true_links(x, percent), partitions)
    found = connected_components(true, f"{scratch}/true")
    classes = nodes.select(*same, "node").join(found, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sketches.drop("registers").join(classes, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, job_dir(spark, "near_duplicates"))
