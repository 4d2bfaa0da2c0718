"""Packing documents into as few training sequences as possible.

Texts are encoded and cut by Spark.  What to put together depends only on how
many pieces there are of each length, so the search works on that table, which
has one row per length however many documents there are.  Each piece then finds
its place by its rank among those of its length.

The search is bin completion: take the largest length left and branch over the
undominated ways to fill the rest of its sequence.  A branch ends when the room
it must waste leaves no hope to beat the best packing so far; best-fit packings
of what is left provide these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrum.llm import encoding
from registrum.session import job_dir

LIMIT = 1024
END_ID = 2
BRANCHES = 400
FILLINGS = 6

# A filling lists (length, how often) of one sequence; a packing lists fillings and how many sequences have each.
Filling = tuple[tuple[int, int], ...]
Packing = list[tuple[Filling, int]]


def best_fit(counts: dict[int, int], limit: int) -> Packing:
    """Place pieces from long to short, each in the fullest sequence that has room; equal ones together."""
    groups: list[list[tuple[Filling, int]]] = [[] for _ in range(limit + 1)]
    rooms = 0  # bit r: some sequence has room r left

    def put(room: int, filling: Filling, times: int) -> None:
        nonlocal rooms
        groups[room].append((filling, times))
        rooms |= 1 << room

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            fits = rooms >> length
            if fits:
                room = (fits & -fits).bit_length() - 1 + length
                filling, times = groups[room].pop()
                if not groups[room]:
                    rooms ^= 1 << room
            else:
                room, filling, times = limit, (), left
            each = room // length
            full = min(times, left // each)
            if full:
                put(room - each * length, (*filling, (length, each)), full)
            left, times = left - full * each, times - full
            if times and left:
                put(room - left * length, (*filling, (length, left)), 1)
                left, times = 0, times - 1
            if times and filling:
                put(room, filling, times)
    return [x for group in groups for x in group]


def least_sequences(counts: dict[int, int], limit: int) -> int:
    """No packing needs fewer: room beside large pieces that no piece of a given length can use is wasted."""
    n = np.zeros(limit + 1, np.int64)
    n[list(counts)] = list(counts.values())
    size = n * np.arange(limit + 1)
    many, much = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(size))
    half = limit // 2
    short = np.arange(half + 1)
    alone = many[-1] - many[limit - short + 1]
    large = many[limit - short + 1] - many[half + 1]
    room = large * limit - (much[limit - short + 1] - much[half + 1])
    small = much[half + 1] - much[short]
    return int((alone + large + np.maximum(0, -(-(small - room) // limit))).max())


def fillings(counts: dict[int, int], length: int, limit: int, most: int = FILLINGS) -> list[Filling]:
    """Undominated fillings of a sequence that holds a piece of ``length``, the least wasteful first.

    A filling is dominated if a longer piece could take the place of one of its
    own, or one piece that of several.  So a single piece that fills the room
    exactly settles it, and no filling leaves room for another piece.  At most
    ``most * 8`` fillings are looked at.
    """
    lengths = sorted(counts, reverse=True)
    found: list[tuple[int, Filling]] = []

    def walk(room: int, first: int, chosen: dict[int, int]) -> None:
        if len(found) >= most * 8:
            return
        spare = {x: counts[x] - chosen.get(x, 0) for x in lengths}
        if spare.get(room):
            found.append((0, tuple(sorted((chosen | {room: chosen.get(room, 0) + 1}).items(), reverse=True))))
            return
        for i in range(first, len(lengths)):
            own = lengths[i]
            for n in range(min(spare[own], room // own), 0, -1):
                walk(room - n * own, i + 1, chosen | {own: chosen.get(own, 0) + n})
        if not any(spare[x] and (x <= room or any(y < x <= y + room for y in chosen if y != length)) for x in lengths):
            found.append((room, tuple(sorted(chosen.items(), reverse=True))))

    walk(limit - length, 0, {length: 1})
    unique = sorted(set(found), key=lambda x: (x[0], len(x[1])))
    return [x for _, x in unique[:most]]


def pack_lengths(counts: dict[int, int], limit: int = LIMIT, branches: int = BRANCHES) -> Packing:
    """Fillings that together use up all ``counts`` pieces, in as few sequences as the search finds.

    The search stops when it meets the lower bound or after ``branches``
    branches; the best packing so far is always complete.
    """
    counts = {k: int(v) for k, v in counts.items() if v}
    if not counts:
        return []

    def size(packing: Packing) -> int:
        return sum(times for _, times in packing)

    best = best_fit(counts, limit)
    fewest, goal = size(best), least_sequences(counts, limit)
    stack: list[tuple[dict[int, int], Packing, int]] = [(counts, [], 0)]
    while stack and fewest > goal and branches > 0:
        branches -= 1
        left, done, used = stack.pop()
        if used + (least_sequences(left, limit) if left else 0) >= fewest:
            continue
        whole = done + best_fit(left, limit)
        if size(whole) < fewest:
            best, fewest = whole, size(whole)
        if not left:
            continue
        steps = []
        for filling in fillings(left, max(left), limit):
            times = min(left[length] // each for length, each in filling)
            for n in sorted({1, times}, reverse=True):
                rest = left | {length: left[length] - n * each for length, each in filling}
                steps.append(({k: v for k, v in rest.items() if v}, [*done, (filling, n)], used + n))
        stack += reversed(steps)
    return best


@dataclass
class Places:
    """Where the pieces of each length go: runs of ranks, one piece per sequence from a first one on."""

    starts: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(cls, packing: Packing, limit: int) -> Places:
        taken, rows, sequence = np.zeros(limit + 1, np.int64), [], 0
        for filling, times in packing:
            offset = 0
            for length, each in filling:
                for _ in range(each):
                    rows.append((cls.key(length, taken[length]), sequence, offset))
                    taken[length] += times
                    offset += length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        return cls(*(np.ascontiguousarray(x) for x in table.T))

    @staticmethod
    def key(length, rank):
        return (length << 44) + rank

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces by length and rank."""
        key = self.key(lengths, ranks)
        at = np.searchsorted(self.starts, key, side="right") - 1
        return self.sequences[at] + key - self.starts[at], self.offsets[at]


def cut_documents(docs: DataFrame, folder: str, limit: int = LIMIT, tokenizer: str | None = None,
                  end_id: int = END_ID) -> DataFrame:
    """Write the pieces of ``doc_id, text`` rows: ``doc_id, piece, start, length, ids`` and their place in the task.

    Texts are encoded with an end id.  Longer ones than ``limit`` are cut so
    that only the first piece may be shorter.  ``ids`` are little-endian
    unsigned 32-bit integers.  A missing text has the end id alone.
    """
    path = tokenizer or encoding.default_tokenizer()
    names = ["doc_id", "piece", "start", "length", "ids", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(limit + 1, np.int64)
        for batch in batches:
            keys = batch["doc_id"]
            rows, ids, size = [], [], 0
            for row, own in enumerate(encoding.encode_column(path, batch["text"])):
                rows.append(row)
                ids.append(np.append(own, np.uint32(end_id)))
                size += len(own) + 1
                if size >= 1 << 22 or row == len(batch) - 1:
                    yield _pieces(keys.take(pa.array(rows)), ids, limit, seen, names)
                    rows, ids, size = [], [], 0

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, place long")
     .withColumn("task", F.spark_partition_id()).write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _pieces(keys: pa.Array, ids: list[np.ndarray], limit: int, seen: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """Pieces of a few documents; ``seen`` counts those of each length in the task so far."""
    sizes = np.array([len(x) for x in ids], np.int64)
    many = -(-sizes // limit)
    doc = np.repeat(np.arange(len(ids)), many)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(many) - many, many)
    ends = sizes[doc] - (many[doc] - 1 - piece) * limit
    starts = np.where(piece == 0, 0, ends - limit)
    lengths = ends - starts
    order = np.argsort(lengths, kind="stable")
    kinds, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
    place = np.empty(len(doc), np.int64)
    place[order] = np.arange(len(doc)) - np.repeat(first - seen[kinds], count)
    seen[kinds] += count
    bounds = np.append(0, np.cumsum(lengths) * 4).astype(np.int32)
    blobs = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(ids))])
    return pa.RecordBatch.from_arrays([keys.take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(starts),
                                       pa.array(lengths), blobs, pa.array(place)], names)


def place_pieces(pieces: DataFrame, limit: int = LIMIT, branches: int = BRANCHES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with their ``length``, ``task`` and ``place``.

    Sequences are numbered from 0 and have no gaps.  Pieces of one length may
    stand for each other, so ranks run through the tasks in turn.
    """
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    lengths = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    places = Places.build(pack_lengths({x["length"]: x["n"] for x in lengths}, limit, branches), limit)
    rest = [x for x in pieces.columns if x not in ("task", "place", "sequence_id", "offset")]
    ranked = pieces.join(ranks, ["length", "task"]).select(*rest, (F.col("before") + F.col("place")).alias("place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = places.find(batch["length"].to_numpy(), batch["place"].to_numpy())
                yield pa.RecordBatch.from_arrays([*(batch[x] for x in rest), *map(pa.array, found)],
                                                 [*rest, "sequence_id", "offset"])

    schema = ", ".join([f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.select(*rest).schema]
                       + ["sequence_id long", "offset long"])
    return ranked.mapInArrow(run, schema)


def sequences(placed: DataFrame) -> DataFrame:
    """The ids of each sequence, from placed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, x: F.concat(done, x["ids"]))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = cut_documents(docs, job_dir(spark, "packing"))
    plain = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "task", "place")
    return place_pieces(plain)
