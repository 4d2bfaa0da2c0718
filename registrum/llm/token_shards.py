"""Token files: each shard holds its documents' ids as one compressed wavelet matrix.

A shard file is a header, the document ids, their token counts and the matrix
(:mod:`registrum.llm.wavelet`).  Documents lie in ascending ``doc_id`` order
within and across shards.  Tasks write under names of their own and the
manifest lists only files of tasks that succeeded, so lost executors and
repeated tasks leave no trace in the result.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrum.llm import encoding, storage
from registrum.llm.wavelet import WaveletMatrix
from registrum.session import job_dir

END_ID = 2
SHARD_TOKENS = 8_000_000


def pack(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """The bytes of one shard file."""
    lengths = np.array([len(x) for x in ids], "<i8")
    keys = np.array([-1 if x is None else x for x in doc_ids], "<i8")
    known = np.array([x is not None for x in doc_ids], np.uint8)
    matrix = WaveletMatrix.build(np.concatenate(ids) if ids else np.zeros(0, "<u4"))
    return struct.pack("<q", len(ids)) + known.tobytes() + keys.tobytes() + lengths.tobytes() + matrix.to_bytes()


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, WaveletMatrix]:
    """Whether each document has an id, the ids, token counts, and the matrix of a shard file."""
    (n,) = struct.unpack_from("<q", data)
    known = np.frombuffer(data, np.uint8, n, 8).view(bool)
    keys = np.frombuffer(data, "<i8", n, 8 + n)
    lengths = np.frombuffer(data, "<i8", n, 8 + 9 * n)
    return known, keys, lengths, WaveletMatrix.from_bytes(memoryview(data)[8 + 17 * n:])


def write_shards(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID,
                 shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode ``doc_id, text`` rows, write shard files below ``folder`` and return their manifest.

    A missing text is encoded as an empty one: only its end id.  Rows that
    repeat a ``doc_id`` are all written, side by side.  An empty table gives an
    empty manifest.  The manifest (``path, first_doc, documents, tokens``) is
    itself a table in the folder.
    """
    path = tokenizer or encoding.default_tokenizer()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list = []
        ids: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            name = storage.new_file(f"{folder}/shards", ".wm")
            storage.write(name, pack(keys, ids))
            return pa.RecordBatch.from_pylist(
                [{"path": name, "first_doc": keys[0], "documents": len(keys), "tokens": size}], schema)

        for batch in batches:
            for key, own in zip(batch["doc_id"].to_pylist(), encoding.encode_column(path, batch["text"]), strict=True):
                if keys and size + len(own) >= shard_tokens:
                    yield flush()
                    keys, ids, size = [], [], 0
                keys.append(key)
                ids.append(np.append(own, np.uint32(end_id)))
                size += len(own) + 1
        if keys:
            yield flush()

    schema = pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("documents", pa.int64()),
                        ("tokens", pa.int64())])
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "path string, first_doc long, documents long, tokens long")
     .write.parquet(f"{folder}/manifest"))
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_shards(manifest: DataFrame) -> DataFrame:
    """Per document, from the shard files: place in the whole token stream, length and checksum."""
    order = Window.orderBy("first_doc", "path")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = manifest.select("path", before.alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known, keys, lengths, matrix = unpack(storage.read(row["path"]))
                ids, ends = matrix.decode(), np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=~known), pa.array(ends - lengths + row["before"]), pa.array(lengths),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # With a stated count, adaptive execution leaves the few small rows apart: each stands for a whole file.
    spread = placed.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to shard files and report each document as read back from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_shards(write_shards(docs, job_dir(spark, "token_shards")))
