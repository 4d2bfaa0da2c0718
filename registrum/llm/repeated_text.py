"""Exact removal of long repeated strings by suffix sorting in blocks.

Every string of ``LENGTH`` bytes holds one anchor: the 32 bytes in it whose hash
is least.  Equal strings have equal anchors at equal places, so suffixes need
to be sorted only among those with the same anchor.  Anchors whose
surroundings repeat as a whole are settled at once; only those with several
different surroundings send their text to be sorted.

There the texts are laid out with their anchors in one column.  Suffix ranks
are first found for a cover of every eighth column, from the right; any other
suffix is then sorted by the few bytes up to the next covered column and the
rank there, so long ties cost no more than short ones.  One column is sorted at
a time, which bounds memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm import row_keys, texts
from registrum.session import job_dir

LENGTH = 100
ANCHOR = 32
COVER = 8
_SHIFTS = LENGTH - ANCHOR + 1
_LEFT, _WIDTH = _SHIFTS - 1, 2 * LENGTH - ANCHOR
_PLACE_BITS = np.uint64(28)

_MARK = np.dtype([("anchor", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "u1"),
                  ("before", "u1")])
_TEXT = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "u1"), ("before", "u1"),
                  ("text", "u1", (_WIDTH,))])
_SPAN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("end", "<u4")])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of one text: hash, first string that has it, number of such strings, place in the first."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    data = np.ascontiguousarray(data)
    loads = np.ndarray((len(data) - 7,), "<u8", buffer=data.data, strides=(1,))
    size = len(data) - ANCHOR + 1
    hashes = loads[:size] * np.uint64(0x9E3779B97F4A7C15)
    for k, factor in ((8, 0xC2B2AE3D27D4EB4F), (16, 0x165667B19E3779F9), (24, 0xD6E8FEB86659FD93)):
        hashes ^= hashes >> np.uint64(31)
        hashes += loads[k:k + size]
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(32)
    least = ((hashes >> _PLACE_BITS) << _PLACE_BITS) | np.arange(size, dtype=np.uint64)
    reach = 1
    while 2 * reach <= _SHIFTS:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(least) - (_SHIFTS - reach)], least[_SHIFTS - reach:])
    place = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return hashes[place[first]], first, np.diff(np.append(first, len(place))), place[first] - first


def _pack(x: np.ndarray) -> bytes:
    """An array of records, field by field, compressed."""
    raw = b"".join(np.ascontiguousarray(x[f]).tobytes() for f in x.dtype.names)
    return zstandard.ZstdCompressor(level=1).compress(raw)


def _unpack(data: bytes, dtype: np.dtype) -> np.ndarray:
    raw = zstandard.ZstdDecompressor().decompress(data)
    out = np.empty(len(raw) // dtype.itemsize, dtype)
    at = 0
    for name in dtype.names:
        field = out[name]
        field[...] = np.frombuffer(raw, field.dtype, field.size, at).reshape(field.shape)
        at += field.nbytes
    return out


def _send(rows: np.ndarray, keys: np.ndarray, buckets: int, kind: int = 0) -> Iterator[dict]:
    """Records split by the bucket of their key."""
    bucket = texts.mix(keys.astype(np.uint64)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    edges = np.append(np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1)), len(rows))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield {"bucket": int(bucket[a]), "kind": kind, "rows": _pack(rows[a:b])}


_PARCEL = "bucket long, kind int, rows binary"
_PARCEL_ARROW = pa.schema([("bucket", pa.int64()), ("kind", pa.int32()), ("rows", pa.binary())])


def _received(batches: Iterator[pa.RecordBatch], dtypes: list[np.dtype]) -> Iterator[list[np.ndarray]]:
    """All records of one bucket, by kind; parcels arrive sorted by bucket."""
    now, held = None, [[] for _ in dtypes]
    for batch in batches:
        for row in (x for i in range(len(batch)) for x in batch.slice(i, 1).to_pylist()):
            if row["bucket"] != now:
                if now is not None:
                    yield [np.concatenate([np.zeros(0, t), *x]) for x, t in zip(held, dtypes, strict=True)]
                now, held = row["bucket"], [[] for _ in dtypes]
            held[row["kind"]].append(_unpack(row["rows"], dtypes[row["kind"]]))
    if now is not None:
        yield [np.concatenate([np.zeros(0, t), *x]) for x, t in zip(held, dtypes, strict=True)]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where any column differs from the row before."""
    out = np.ones(len(columns[0]), bool)
    out[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    return out


def settle(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split anchors of a bucket: spans repeated as a whole, and those whose text must be sorted."""
    rows = rows[np.lexsort([rows["start"], rows["doc"], rows["around"], rows["anchor"]])]
    if not len(rows):
        return np.zeros(0, _SPAN), rows
    new_anchor = _changes(rows["anchor"])
    first = _changes(rows["anchor"], rows["around"])
    group = np.cumsum(new_anchor) - 1
    mixed = np.bincount(group, first) > 1
    again = rows[~first]
    spans = np.zeros(len(again), _SPAN)
    spans["doc"], spans["start"] = again["doc"], again["start"]
    spans["end"] = again["start"] + again["count"] + (LENGTH - 1)
    return spans, rows[first & mixed[group]]


def sort_suffixes(rows: np.ndarray) -> np.ndarray:
    """Strings of laid-out texts that also start earlier, as spans."""
    if not len(rows):
        return np.zeros(0, _SPAN)
    grid = np.zeros((len(rows), _WIDTH + COVER), np.uint8)
    grid[:, :_WIDTH] = rows["text"]
    words = np.ndarray((len(rows), _WIDTH + 1), ">u8", buffer=grid.data, strides=(grid.shape[1], 1))
    _, group = np.unique(rows["anchor"], return_inverse=True)
    age = np.empty(len(rows), np.int64)
    age[np.lexsort([rows["start"], rows["doc"]])] = np.arange(len(rows))
    ranks = np.zeros((-(-_WIDTH // COVER) + 1, len(rows)), np.int64)
    for k in range(len(ranks) - 2, -1, -1):
        head = words[:, k * COVER].astype(np.uint64)
        order = np.lexsort([ranks[k + 1], head])
        ranks[k, order] = np.cumsum(_changes(head[order], ranks[k + 1][order]))
    found = []
    for column in range(_SHIFTS):
        shift = _LEFT - column
        own = np.flatnonzero((rows["before"] >= shift) & (rows["before"].astype(int) - shift < rows["count"]))
        if len(own) < 2:
            continue
        cover = -(-column // COVER)
        gap = cover * COVER - column
        head = words[own, column].astype(np.uint64) >> np.uint64(64 - 8 * gap) if gap else np.zeros(len(own), np.uint64)
        order = own[np.lexsort([age[own], ranks[cover][own], head, group[own]])]
        same = (group[order[1:]] == group[order[:-1]]) & (
            grid[order[1:], column:column + LENGTH] == grid[order[:-1], column:column + LENGTH]).all(axis=1)
        run = np.cumsum(np.concatenate([[True], ~same])) - 1
        oldest = np.minimum.reduceat(age[order], np.flatnonzero(np.concatenate([[True], ~same])))
        late = order[age[order] != oldest[run]]
        spans = np.zeros(len(late), _SPAN)
        spans["doc"] = rows["doc"][late]
        spans["start"] = rows["start"][late] + rows["before"][late] - shift
        spans["end"] = spans["start"] + LENGTH
        found.append(spans)
    return np.concatenate([np.zeros(0, _SPAN), *found])


def _union(spans: np.ndarray) -> np.ndarray:
    """Spans merged per document where they overlap or touch."""
    spans = spans[np.lexsort([spans["start"], spans["doc"]])]
    if not len(spans):
        return spans
    _, doc = np.unique(spans["doc"], return_inverse=True)
    base = doc.astype(np.int64) << 33
    ends = np.maximum.accumulate(base + spans["end"])
    first = np.concatenate([[True], base[1:] + spans["start"][1:] > ends[:-1]])
    out = spans[first].copy()
    out["end"] = (ends - base)[np.append(np.flatnonzero(first)[1:] - 1, len(spans) - 1)]
    return out


def _per_document(rows: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Ids of the documents that have records, and the records of each."""
    rows = rows[np.argsort(rows["doc"], kind="stable")]
    if not len(rows):
        return rows["doc"], []
    first = np.flatnonzero(_changes(rows["doc"]))
    ends = np.append(first[1:], len(rows))
    return rows["doc"][first], [rows[a:b].tobytes() for a, b in zip(first, ends, strict=True)]


def repeated_spans(docs: DataFrame, scratch: str) -> DataFrame:
    """Byte spans of each document that an earlier text repeats (``doc_id, spans``), as packed records.

    ``docs`` has ``doc_id, text``.  Earlier means a smaller ``doc_id``, or an
    earlier start in the same document.  Texts under 100 bytes have no spans.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def parcels(rows: Iterator[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(list(rows), _PARCEL_ARROW)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch["doc_id"].fill_null(-1).to_numpy()
            for part in texts.slices(batch["text"]):
                for i in range(part.rows):
                    data = part.data[part.offsets[i]:part.offsets[i + 1]]
                    anchor, start, count, before = anchors(data)
                    rows = np.empty(len(anchor), _MARK)
                    view = memoryview(np.ascontiguousarray(data))
                    rows["around"] = [xxhash.xxh3_64_intdigest(view[a:b], seed=s) for a, b, s in zip(
                        start.tolist(), (start + count + LENGTH - 1).tolist(), before.tolist(), strict=True)]
                    rows["anchor"], rows["doc"], rows["start"] = anchor, ids[part.first + i], start
                    rows["count"], rows["before"] = count, before
                    held.append(rows)
                    size += len(rows)
                if size > 500_000:
                    rows = np.concatenate(held)
                    yield parcels(_send(rows, rows["anchor"], buckets))
                    held, size = [], 0
        if size:
            rows = np.concatenate(held)
            yield parcels(_send(rows, rows["anchor"], buckets))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (rows,) in _received(batches, [_MARK]):
            spans, mixed = settle(rows)
            spans = _union(spans)
            yield parcels([*_send(spans, spans["doc"], buckets), *_send(mixed, mixed["doc"], buckets, 1)])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans, mixed in _received(batches, [_SPAN, _MARK]):
            for name, rows in (("spans", _union(spans)), ("mixed", mixed)):
                ids, packed = _per_document(rows)
                other = "mixed" if name == "spans" else "spans"
                yield pa.RecordBatch.from_pydict(
                    {"doc": ids, name: packed, other: pa.nulls(len(ids), pa.binary())},
                    pa.schema([("doc", pa.int64()), ("spans", pa.binary()), ("mixed", pa.binary())]))

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for text, mixed in zip(batch["text"].to_pylist(), batch["mixed"].to_pylist(), strict=True):
                marks = np.frombuffer(mixed, _MARK)
                data = np.concatenate([np.zeros(_LEFT, np.uint8), np.frombuffer(text.encode(), np.uint8),
                                       np.zeros(_WIDTH, np.uint8)])
                rows = np.empty(len(marks), _TEXT)
                for name in ("anchor", "doc", "start", "count", "before"):
                    rows[name] = marks[name]
                from_left = marks["start"].astype(np.int64) + marks["before"]
                column = np.arange(_WIDTH)
                used = (column >= _LEFT - marks["before"][:, None].astype(int)) & (
                    column < _LEFT - marks["before"][:, None].astype(int) + marks["count"][:, None] + LENGTH - 1)
                rows["text"] = np.where(used, data[from_left[:, None] + column], 0)
                held.append(rows)
            rows = np.concatenate(held) if held else np.zeros(0, _TEXT)
            for low in range(0, len(rows), 100_000):
                yield parcels(_send(rows[low:low + 100_000], rows["anchor"][low:low + 100_000], 4 * buckets))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (rows,) in _received(batches, [_TEXT]):
            spans = _union(sort_suffixes(rows))
            yield parcels(_send(spans, spans["doc"], buckets))

    def meet(rows: DataFrame) -> DataFrame:
        return rows.repartition(buckets, "bucket").sortWithinPartitions("bucket")

    per_doc = "doc long, spans binary, mixed binary"
    marked = meet(plain.mapInArrow(mark, _PARCEL)).mapInArrow(compare, _PARCEL)
    meet(marked).mapInArrow(gather, per_doc).write.parquet(f"{scratch}/whole")
    whole = spark.read.parquet(f"{scratch}/whole")
    asked = plain.withColumn("doc", F.coalesce("doc_id", F.lit(-1))).join(
        whole.filter("mixed is not null").select("doc", "mixed"), "doc").select("text", "mixed")
    parts = meet(asked.mapInArrow(lay_out, _PARCEL)).mapInArrow(sort, _PARCEL)
    meet(parts).mapInArrow(gather, per_doc).write.parquet(f"{scratch}/parts")
    both = whole.union(spark.read.parquet(f"{scratch}/parts")).filter("spans is not null")
    return both.groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list("spans").alias("spans"))


def remove_repeats(docs: DataFrame, scratch: str) -> DataFrame:
    """What is left of each ``doc_id, text`` row without its repeated bytes.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` with the
    remaining bytes in ``kept``.  Missing and empty texts keep nothing and lose
    nothing.  Where ids are missing or repeated, every row counts as a document
    of its own; those without an id come last, so they lose what others have.
    """
    rows, key = row_keys.keyed(docs.select("doc_id", "text"), f"{scratch}/keyed")
    if key != "doc_id":
        found = remove_repeats(rows.select(F.col(key).alias("doc_id"), "text"), f"{scratch}/rows")
        names = rows.select(F.col(key).alias("row"), F.col("doc_id").cast("long"))
        return found.withColumnRenamed("doc_id", "row").join(names, "row").select("doc_id", *found.columns[1:])
    spans = repeated_spans(docs, scratch).withColumnRenamed("doc_id", "doc")
    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                            ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])
        for batch in batches:
            rows = []
            for doc, text, found in zip(*(batch[x].to_pylist() for x in ("doc_id", "text", "spans")), strict=True):
                data = (text or "").encode()
                own = _union(np.frombuffer(b"".join(found or []), _SPAN))
                edges = [0, *np.stack([own["start"], own["end"]], axis=1).ravel().tolist(), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append({"doc_id": doc, "n_bytes": len(data), "n_removed": len(data) - len(kept),
                             "n_spans": len(own), "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return plain.join(spans, F.coalesce(plain["doc_id"], F.lit(-1)) == spans["doc"], "left").drop("doc").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated bytes of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs, job_dir(spark, "repeated_text")).drop("kept")
