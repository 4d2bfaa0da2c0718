"""Benchmark passages in training texts, found through a positional inverted index.

The index is split by document into segments.  A segment lists, for every
word, the ascending positions at which it stands.  A phrase is searched from
its rarest word: that word's positions, moved by its place in the phrase, are
intersected with the equally moved lists of the others.  Benchmark items are a
stated set of queries; every segment goes through them in blocks, so neither
side has to fit in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm import storage, texts
from registrum.session import job_dir

WINDOW = 10
QUERY_BLOCK = 200_000
_CANDIDATES = 2_000_000


@dataclass
class Segment:
    """Postings of consecutive documents: ``positions[first[t]:first[t + 1]]`` belong to ``terms[t]``."""

    terms: np.ndarray
    first: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, bounds: np.ndarray) -> Segment:
        order = np.argsort(hashes, kind="stable")
        terms, first = np.unique(hashes[order], return_index=True)
        return cls(terms, np.append(first, len(order)).astype(np.int64), order.astype(np.uint32), bounds)

    def to_bytes(self) -> list[bytes]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        return [squeeze(np.ascontiguousarray(x).tobytes()) for x in (
            self.terms, np.diff(self.first).astype(np.uint32), self.positions, self.bounds.astype(np.int64))]

    @classmethod
    def from_bytes(cls, parts: list[bytes]) -> Segment:
        expand = zstandard.ZstdDecompressor().decompress
        terms, counts, positions, bounds = (np.frombuffer(expand(x), t) for x, t in zip(
            parts, (np.uint64, np.uint32, np.uint32, np.int64), strict=True))
        return cls(terms, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]), positions, bounds)

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers of hashes and whether the segment has them."""
        if not len(self.terms):
            return np.zeros(hashes.shape, np.int64), np.zeros(hashes.shape, bool)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return at, self.terms[at] == hashes

    def phrases(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Exact matches of phrases (rows of word hashes) as phrase numbers and start positions."""
        term, known = self.lookup(words)
        used = np.arange(words.shape[1]) < lengths[:, None]
        alive = np.flatnonzero((known | ~used).all(axis=1) & (lengths > 0))
        term, used = term[alive], used[alive]
        frequency = np.where(used, self.first[term + 1] - self.first[term], np.iinfo(np.int64).max)
        order = np.argsort(frequency, axis=1, kind="stable")
        rarest = np.take_along_axis(frequency, order[:, :1], axis=1)[:, 0] if len(alive) else np.zeros(0, np.int64)
        keys = self._keys()
        ends = np.cumsum(rarest)
        low = 0
        while low < len(alive):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _CANDIDATES, side="right")))
            part = np.arange(low, high)
            phrase = np.repeat(part, rarest[part])
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(rarest[part]) - rarest[part], rarest[part])
            place = order[phrase, 0]
            start = self.positions[self.first[term[phrase, place]] + within].astype(np.int64) - place
            for step in range(1, words.shape[1]):
                place = order[phrase, step]
                wanted = (term[phrase, place].astype(np.uint64) << np.uint64(32)) + (start + place).astype(np.uint64)
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                keep = (start >= 0) & ((keys[at] == wanted) | ~used[phrase, place])
                phrase, start = phrase[keep], start[keep]
            keep = start >= 0
            phrase, start = phrase[keep], start[keep]
            row = np.searchsorted(self.bounds, start, side="right") - 1
            whole = start + lengths[alive[phrase]] <= self.bounds[row + 1]
            yield alive[phrase[whole]], start[whole]
            low = high

    def _keys(self) -> np.ndarray:
        counts = np.diff(self.first)
        return (np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << np.uint64(32)) + self.positions

    def near(self, words: np.ndarray, slop: int) -> np.ndarray:
        """Proximity: positions of the rarest word around which all words stand within ``slop`` words of it."""
        term, known = self.lookup(words)
        if not len(words) or not known.all():
            return np.zeros(0, np.int64)
        lists = sorted((self.positions[self.first[t]:self.first[t + 1]].astype(np.int64) for t in term), key=len)
        found = lists[0]
        row = np.searchsorted(self.bounds, found, side="right") - 1
        for other in lists[1:]:
            low = np.maximum(found - slop, self.bounds[row])
            high = np.minimum(found + slop + 1, self.bounds[row + 1])
            keep = np.searchsorted(other, low) < np.searchsorted(other, high)
            found, row = found[keep], row[keep]
        return found


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``doc_id, text`` rows as a table of segments below ``folder``.

    Words are runs of letters, digits and non-ASCII characters with A-Z
    lowered.  Missing and empty texts have no words but keep their row, and
    repeated rows are indexed each.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch["text"], 8 << 20):
                part = part.lower()
                words = texts.find_words(part, texts.ALPHANUMERIC)
                segment = Segment.build(texts.hash_spans(part.data, words.starts, words.ends), words.bounds)
                doc_ids = batch["doc_id"].slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())),
                     *[pa.array([x], pa.binary()) for x in segment.to_bytes()]],
                    ["doc_ids", "terms", "counts", "positions", "bounds"])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .mapInArrow(index, "doc_ids array<long>, terms binary, counts binary, positions binary, bounds binary")
     .write.parquet(f"{folder}/segments"))
    return docs.sparkSession.read.parquet(f"{folder}/segments")


def write_queries(items: DataFrame, folder: str, window: int = WINDOW) -> DataFrame:
    """Write each item's windows of ``window`` words, or all its words if it has fewer, in blocks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch["text"], 1 << 20):
                part = part.lower()
                words = texts.find_words(part, texts.ALPHANUMERIC)
                hashes = np.append(texts.hash_spans(part.data, words.starts, words.ends),
                                   np.zeros(window, np.uint64))
                counts, rows = words.counts, words.rows()
                start = np.arange(len(words))
                begins = (start + window <= words.bounds[rows + 1]) | (start == words.bounds[rows])
                start, rows = start[begins], rows[begins]
                lengths = np.minimum(counts[rows], window)
                grid = hashes[start[:, None] + np.arange(window)]
                grid[np.arange(window) >= lengths[:, None]] = 0
                ids = batch["item_id"].slice(part.first, part.rows).to_pylist()
                for low in range(0, len(start), QUERY_BLOCK):
                    block = slice(low, low + QUERY_BLOCK)
                    name = storage.new_file(f"{folder}/blocks", ".bin")
                    storage.write(name, lengths[block].astype("<i8").tobytes() + grid[block].astype("<u8").tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name]), pa.array([[ids[i] for i in rows[block]]], pa.list_(pa.string()))],
                        ["path", "items"])

    (items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).coalesce(8)
     .mapInArrow(cut, "path string, items array<string>").write.parquet(f"{folder}/queries"))
    return items.sparkSession.read.parquet(f"{folder}/queries")


def search(segments: DataFrame, queries: DataFrame, folder: str, window: int = WINDOW) -> DataFrame:
    """Per indexed document: its words, those inside a benchmark window, and the items found."""
    blocks = []
    for row in queries.toLocalIterator():
        name = storage.new_file(f"{folder}/names", ".txt")
        storage.write(name, "\n".join(x or "" for x in row["items"]).encode())
        blocks.append((row["path"], name))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segment = Segment.from_bytes([row[x] for x in ("terms", "counts", "positions", "bounds")])
                edges = np.zeros(len(segment.positions) + 1, np.int64)
                found: list[set[str]] = [set() for _ in row["doc_ids"]]
                for path, names in blocks:
                    data = storage.read(path)
                    n = len(data) // (8 * (window + 1))
                    lengths = np.frombuffer(data, "<i8", n)
                    words = np.frombuffer(data, "<u8", offset=8 * n).reshape(n, window)
                    items = np.array(storage.read(names).decode().split("\n"), dtype=object)
                    for phrase, start in segment.phrases(words, lengths):
                        np.add.at(edges, start, 1)
                        np.add.at(edges, start + lengths[phrase], -1)
                        doc = np.searchsorted(segment.bounds, start, side="right") - 1
                        for d, i in set(zip(doc.tolist(), items[phrase].tolist(), strict=True)):
                            found[d].add(i)
                hits = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])[segment.bounds]
                joined = [",".join(sorted(x)) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.diff(segment.bounds)), pa.array(np.diff(hits)),
                     pa.array([len(x) for x in found], pa.int64()),
                     pa.array([hashlib.sha256(x.encode()).hexdigest() for x in joined]),
                     pa.array(np.diff(hits) > 0)],
                    ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return segments.mapInArrow(find, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                                     "contaminated boolean")


def find_contamination(docs: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    """Index the documents, then look up every benchmark window in them."""
    return search(build_index(docs, folder), write_queries(items, folder), folder)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_contamination(docs, items, job_dir(spark, "decontamination"))
