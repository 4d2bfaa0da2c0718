"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to whole numbers, so every result is exact and does not
depend on how the rows are spread.  Vectors are stored in chunks with one
dictionary of distinct values per dimension.  A pass over a chunk squares the
difference of each distinct value to each codebook entry once; distances of
parts are then looked up by dictionary code and added.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.session import job_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
CHUNK_VALUES = 4_000_000
_CHUNK = "rows binary, codes binary, sizes binary, dictionary binary"


@dataclass
class Chunk:
    """Vectors as codes into one dictionary of distinct whole numbers per dimension."""

    codes: np.ndarray
    values: list[np.ndarray]

    @classmethod
    def build(cls, grid: np.ndarray) -> Chunk:
        """From one row of whole numbers per vector, at most 65,536 of them."""
        codes, values = np.zeros(grid.T.shape, np.uint16), []
        for i, column in enumerate(grid.T):
            found = pa.array(column).dictionary_encode()
            codes[i] = found.indices.to_numpy()
            values.append(found.dictionary.to_numpy())
        return cls(codes, values)

    def nearest(self, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part (the first of equals) and its squared distance, one row per part."""
        parts, _, width = codebooks.shape
        best = np.zeros((parts, self.codes.shape[1]), np.int64)
        error = np.zeros_like(best)
        for part in range(parts):
            far = 0
            for at in range(width):
                i = part * width + at
                squares = (self.values[i][:, None] - codebooks[part, :, at]) ** 2
                far = far + squares[self.codes[i]]
            best[part] = far.argmin(axis=1)
            error[part] = far.min(axis=1)
        return best, error

    def totals(self, best: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the parts that chose each entry, by dimension and entry, and how many chose it, by part."""
        width = len(self.values) // len(best)
        sums = np.zeros((len(self.values), entries), np.int64)
        for i, own in enumerate(self.values):
            chosen = best[i // width] * len(own) + self.codes[i]
            sums[i] = np.bincount(chosen, minlength=entries * len(own)).reshape(entries, -1) @ own
        return sums, np.stack([np.bincount(x, minlength=entries) for x in best])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, Chunk]]:
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.frombuffer(row["sizes"], "<i8")
            values = np.split(np.frombuffer(row["dictionary"], "<i8"), np.cumsum(sizes)[:-1])
            yield row["rows"], Chunk(np.frombuffer(row["codes"], "<u2").reshape(len(sizes), -1), values)


def _store(vectors: DataFrame, column: str, width: int, scale: int, folder: str) -> DataFrame:
    """Write the chunks of all vectors; other columns go along as they are."""
    padded = -(-width // PARTS) * PARTS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, min(1 << 16, CHUNK_VALUES // padded))
        for whole in batches:
            for batch in (whole.slice(i, step) for i in range(0, len(whole), step)):
                found = batch[column].flatten().to_numpy(zero_copy_only=False).astype(float)
                grid = np.zeros((len(batch), padded), np.int64)
                grid[:, :width] = np.floor(found.reshape(-1, width) * scale)
                chunk = Chunk.build(grid)
                rest = batch.select([x for x in batch.schema.names if x != column])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rest.schema) as out:
                    out.write_batch(rest)
                row = {"rows": sink.getvalue().to_pybytes(), "codes": chunk.codes.astype("<u2").tobytes(),
                       "sizes": np.array([len(x) for x in chunk.values], "<i8").tobytes(),
                       "dictionary": np.concatenate(chunk.values).astype("<i8").tobytes()}
                yield pa.RecordBatch.from_pylist([row])

    vectors.mapInArrow(pack, _CHUNK).write.parquet(folder)
    return vectors.sparkSession.read.parquet(folder)


def _improve(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Replace each entry by the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * width + parts) * entries, np.int64)
        for _, chunk in _read(batches):
            sums, counts = chunk.totals(chunk.nearest(codebooks)[0], entries)
            total += np.concatenate([sums.ravel(), counts.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    found = chunks.select("codes", "sizes", "dictionary", F.lit(b"").alias("rows")).mapInArrow(
        run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place")
    total = found["total"].to_numpy()
    sums = total[:parts * width * entries].reshape(parts, width, entries).transpose(0, 2, 1)
    counts = total[parts * width * entries:].reshape(parts, entries, 1)
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _measurable(column: str, width: int, scale: int) -> Column:
    """Vectors of the right length with finite components whose squared distances fit 64 bits."""
    most = 2.0 ** 30 / (scale * math.sqrt(width))
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) > most))
    return F.col(column).isNotNull() & (F.size(column) == width) & ~odd


def compress(vectors: DataFrame, scratch: str, column: str = "embedding", key: str = "vec_id",
             entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Code and squared error of each vector, and the codebooks (part, entry, position).

    Codebooks start as the vectors with the smallest keys (missing keys last,
    equal ones by their vectors), so fewer vectors than ``entries`` give fewer
    entries.  Left out are missing vectors, those with missing or non-finite
    components, those of another length than the first one by key, and those
    too large to be measured in 64 bits.  A length that 8 does not divide is
    filled up with zeros.  All other columns of ``vectors`` are returned beside
    ``code`` and ``error``, which replace columns of these names.  Rows that
    repeat a key are coded each; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    plain = vectors.drop("code", "error").withColumn(column, F.col(column).cast("array<double>"))
    order = [F.col(key).asc_nulls_last(), F.col(column)]
    finite = plain.filter(F.col(column).isNotNull() & (F.size(column) > 0)
                          & ~F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    first = finite.orderBy(*order).select(F.size(column)).head()
    rest = [x for x in plain.schema if x.name != column]
    schema = ", ".join([f"`{x.name}` {x.dataType.simpleString()}" for x in rest] + ["code string", "error long"])
    if first is None:
        return spark.createDataFrame([], schema), np.zeros((PARTS, 0, 0), np.int64)
    width = first[0]
    usable = plain.filter(_measurable(column, width, scale))
    seeds = [x[0] for x in usable.orderBy(*order).select(column).limit(entries).collect()]
    grid = np.zeros((len(seeds), -(-width // PARTS) * PARTS), np.int64)
    if seeds:
        grid[:, :width] = np.floor(np.array(seeds) * scale)
    codebooks = grid.reshape(len(seeds), PARTS, -1).transpose(1, 0, 2)
    chunks = _store(usable, column, width, scale, f"{scratch}/chunks")
    for _ in range(rounds if seeds else 0):
        codebooks = _improve(chunks, codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in _read(batches):
            best, error = chunk.nearest(codebooks)
            digits = best.T.astype(np.uint8).tobytes().hex().encode()
            ends = np.arange(best.shape[1] + 1, dtype=np.int32) * 2 * len(best)
            code = pa.StringArray.from_buffers(best.shape[1], pa.py_buffer(ends), pa.py_buffer(digits))
            own = pa.ipc.open_stream(rows).read_next_batch()
            yield pa.RecordBatch.from_arrays([*own.columns, code, pa.array(error.sum(axis=0))],
                                             [*own.schema.names, "code", "error"])

    chunks.mapInArrow(run, schema).write.parquet(f"{scratch}/codes")
    return spark.read.parquet(f"{scratch}/codes"), codebooks


def decode(code: str, codebooks: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([codebooks[i, x] for i, x in enumerate(bytes.fromhex(code))]) / scale


def digest(codebooks: np.ndarray) -> str:
    """A checksum of all entries."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_group_error(codes: DataFrame, by: Sequence[str] = ("label",), name: str = "label_error") -> DataFrame:
    """Add the summed error of all rows with equal ``by`` columns; missing values are equal."""
    totals = codes.groupBy(*[F.col(x).alias(f"_{x}") for x in by]).agg(F.sum("error").alias(name))
    same = F.lit(True)
    for x in by:
        same = same & F.col(x).eqNullSafe(F.col(f"_{x}"))
    return codes.join(totals, same).drop(*[f"_{x}" for x in by])


def code_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code, error and error by label of every usable embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, codebooks = compress(vectors, job_dir(spark, "vector_codes"))
    return with_group_error(codes).select("vec_id", "code", "error", "label_error",
                                          F.lit(digest(codebooks)).alias("codebooks_sha256"))
