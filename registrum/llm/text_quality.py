"""Quality rules: gradient-boosted trees over document statistics, behind two plain rules.

The trees learn from a bounded sample of labelled documents.  Constraints keep
the verdict explainable: more repetition, more symbols or more capitals can
never make a document look better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm import texts, trees
from registrum.llm.texts import byte_class

TRAINING_ROWS = 20_000
MIN_WORDS = 20
MAX_REPEATED = 30
KEEP_SCORE = 0.5
REPEAT_WINDOW = 8

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITALS, _DIGITS, _MARKS = byte_class((0x41, 0x5A)), byte_class((0x30, 0x39)), byte_class((0x21, 0x2F), (0x3A, 0x40))
_NOT_CONTINUED = ~byte_class((0x80, 0xBF))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features of the trees, each with the way the score may move as it grows.
FEATURES = {"log_words": 0, "word_length": 0, "symbol_share": -1, "duplicate_line_share": -1, "repeated_share": -1,
            "capital_share": -1, "digit_share": 0, "mark_share": 0, "distinct_share": 0, "words_per_line": 0}


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Values that occur more than once."""
    ordered = np.sort(keys)
    return np.unique(ordered[1:][ordered[1:] == ordered[:-1]])


def _among(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(values):
        return np.zeros(len(keys), bool)
    return values[np.minimum(np.searchsorted(values, keys), len(values) - 1)] == keys


def statistics(part: texts.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Exact counts (``COUNTS``) and tree features (``FEATURES``) of each text of a slice."""
    data = part.data
    words = texts.find_words(part)
    rows, n_words = words.rows(), words.counts
    hashes = texts.hash_spans(data, words.starts, words.ends)
    salt = texts.mix(np.arange(part.rows, dtype=np.uint64) + np.uint64(1))

    chars = part.count(texts.NOT_SPACE[data] & _NOT_CONTINUED[data])
    symbols = part.count(_SYMBOLS[data])

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[ends - 1] == 0x0A)) if len(ends) else ends
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[filled], ends[filled]
    line_rows = np.searchsorted(part.offsets, starts, side="right") - 1
    n_lines = np.bincount(line_rows, minlength=part.rows)
    distinct = np.unique(texts.hash_spans(data, starts, ends) ^ salt[line_rows], return_index=True)[1]
    dup_lines = n_lines - np.bincount(line_rows[distinct], minlength=part.rows)

    begins = texts.run_starts(words, REPEAT_WINDOW)
    windows = texts.runs(hashes, REPEAT_WINDOW)[begins] ^ salt[rows[begins]]
    edges = np.zeros(len(words) + 1, np.int64)
    again = begins[_among(windows, _repeats(windows))]
    edges[again] += 1
    edges[again + REPEAT_WINDOW] -= 1
    repeated = np.diff(np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])[words.bounds])

    firsts = np.unique(hashes ^ salt[rows], return_index=True)[1]
    kinds = np.bincount(rows[firsts], minlength=part.rows)
    counts = np.stack([n_words, chars, symbols, dup_lines, repeated], axis=1)
    some, some_chars = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(n_words), chars / some, symbols / some_chars, dup_lines / np.maximum(n_lines, 1), repeated / some,
        part.count(_CAPITALS[data]) / some_chars, part.count(_DIGITS[data]) / some_chars,
        part.count(_MARKS[data]) / some_chars, kinds / some, n_words / np.maximum(n_lines, 1)], axis=1)
    return counts, features


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> trees.Trees:
    """Fit the trees on at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
              .filter("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    texts_of = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["quality"].slice(part.first, part.rows), pa.array(list(statistics(part)[1]))],
                    ["quality", "features"])

    found = (texts_of.join(chosen, "doc_id").select("quality", "text")
             .mapInArrow(measure, "quality int, features array<double>").toArrow())
    grid = np.array(found["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return trees.fit(grid, np.array(found["quality"].to_pylist(), float), np.array(list(FEATURES.values())))


def judge(docs: DataFrame, model: trees.Trees, keep_score: float = KEEP_SCORE) -> DataFrame:
    """Counts, rules and verdict for each ``doc_id, text`` row.

    ``base_failed`` marks fewer than 20 words or more than 30 % of the words in
    repeated 8-word windows; missing and empty texts fail it.  The rest is kept
    when the trees score it at ``keep_score`` or more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch["text"]):
                counts, features = statistics(part)
                score = model.score(features)
                failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED * counts[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, part.rows), *[pa.array(x) for x in counts.T],
                     pa.array(failed), pa.array(~failed & (score >= keep_score)), pa.array(score)],
                    ["doc_id", *COUNTS, "base_failed", "kept", "score"])

    fields = ", ".join(f"{x} long" for x in ("doc_id", *COUNTS))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"{fields}, base_failed boolean, kept boolean, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judge(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
