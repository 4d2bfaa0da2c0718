"""Interpolated modified Kneser-Ney trigram model, counted in Spark and mapped by workers.

Counting passes sorted arrays, not rows: every task counts its own words and
trigrams and hands each bucket one array.  A bucket is merged once and written
as sorted arrays of 64-bit hashes.  Workers map these files into memory to
score texts, so the model need not fit into it.

Known words are numbered, frequent ones low, so that trigrams travel in few
bytes.  Trigrams are dealt by their middle word, which brings all words around it
together: one merge gives counts of trigrams, of different words before a pair
and of what follows a pair.  Very frequent middle words are spread by the pair
that follows instead, and their contexts are summed in a second, small pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm import storage, texts
from registrum.session import job_dir

END = np.uint64(0x5DEECE66D1CE4E5B)
BEGIN, UNKNOWN = np.uint64(0), np.uint64(2 ** 64 - 1)  # numbers that no known word has
ADDED = 0.1
_BATCH_TOKENS = (1 << 21) - 3  # words of a batch, two before it and the begin are numbered with 21 bits
_FREQUENT_PER_BUCKET = 8
_LISTED = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def tokens(part: texts.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (words, then one end per text), and the bounds of texts among them."""
    part = part.lower()
    words = texts.find_words(part)
    bounds = words.bounds + np.arange(part.rows + 1)
    out = np.empty(len(words) + part.rows, np.uint64)
    out[np.arange(len(words)) + words.rows()] = texts.hash_spans(part.data, words.starts, words.ends)
    out[bounds[1:] - 1] = END
    return out, bounds


def before(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of the token before each one; texts start after a begin."""
    out = np.roll(words, 1)
    out[bounds[:-1]] = BEGIN
    return out


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of a word or hash followed by another."""
    return texts.mix(left * _STEP + right)


@dataclass
class Places:
    """Which bucket, named by the highest ``bits`` of a key, holds a pair or trigram."""

    bits: int
    frequent: np.ndarray  # ascending

    def spread(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return self.frequent[at] == words

    def key(self, word: np.ndarray, pair: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """The hash ``gram`` in the bucket of ``word``, or of ``pair`` if the word is frequent."""
        low = np.uint64(64 - self.bits)
        return ((np.where(self.spread(word), pair, texts.mix(word)) >> low) << low) | (gram >> np.uint64(self.bits))


def _sum(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values[order], first)


def _kinds(counts: np.ndarray) -> np.ndarray:
    """Per gram: its count, and whether that is 1, 2, or 3 and more."""
    return np.column_stack([counts, counts == 1, counts == 2, counts >= 3]).astype(np.int64)


def _tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def discounts(tally: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts of counts 0, 1, 2 and 3 or more, within what a count can give."""
    one, two, three, four = (max(x, 1) for x in tally)
    y = one / (one + 2 * two)
    return np.clip([0, 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three],
                   [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.85])


def _squeeze(x: np.ndarray) -> bytes:
    """Compress 64-bit values by byte place, as most have few bytes."""
    planes = np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _expand(x: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(x), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8")[:, 0]


_PART = "bucket long, kind string, arrays array<binary>"
_PART_ARROW = pa.schema([("bucket", pa.int64()), ("kind", pa.string()), ("arrays", pa.list_(pa.binary()))])


def _parts(kind: str, buckets: np.ndarray, *columns: np.ndarray) -> Iterator[dict]:
    """One row of compressed arrays per bucket; ``buckets`` ascend."""
    edges = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        yield {"bucket": int(buckets[a]), "kind": kind,
               "arrays": [_squeeze(x[a:b]) for x in columns]}


def _bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, list[np.ndarray]]]]:
    """Joined arrays by kind of each bucket; rows arrive sorted by bucket."""
    now, held = None, {}

    def joined() -> dict[str, list[np.ndarray]]:
        return {kind: [np.concatenate([_expand(y) for y in x]) for x in zip(*rows, strict=True)]
                for kind, rows in held.items()}

    for batch in batches:
        for row in batch.to_pylist():
            if row["bucket"] != now:
                if held:
                    yield now, joined()
                now, held = row["bucket"], {}
            held.setdefault(row["kind"], []).append(row["arrays"])
    if held:
        yield now, joined()


def _small(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _write(folder: str, name: str, bucket: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Write ascending keys with values; keys whose only value is 1 go to a file without values."""
    if not len(keys):
        return
    values = values.reshape(len(keys), -1)
    single = (values[:, 0] == 1) if values.shape[1] == 1 else np.zeros(len(keys), bool)
    for suffix, data in (("ones", keys[single].tobytes()), ("keys", keys[~single].tobytes()),
                         ("values", _small(values[~single]))):
        if data:
            storage.replace(f"{folder}/{name}/{bucket}.{suffix}", data)


@dataclass
class Table:
    """Sorted keys with one or more whole numbers each, in files named by bucket."""

    folder: str
    bits: int
    width: int = 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Values of each key, 0 where absent."""
        keys, at = np.unique(keys, return_inverse=True)
        out = np.zeros((len(keys), self.width), np.int64)
        names = _bucket(keys, self.bits)
        edges = np.append(np.flatnonzero(np.diff(names, prepend=-1)), len(keys))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            path = f"{self.folder}/{names[a]}"
            for suffix in ("ones", "keys") if self.width == 1 else ("keys",):
                known = storage.mapped(f"{path}.{suffix}", "<u8")
                if len(known):
                    place = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                    hit = np.flatnonzero(known[place] == keys[a:b])
                    if suffix == "ones":
                        out[a + hit] = 1
                    elif len(hit):
                        values = storage.mapped(f"{path}.values", "u1")
                        values = values.view(f"<u{len(values) // len(known) // self.width}")
                        out[a + hit] = values.reshape(-1, self.width)[place[hit]]
        return out[at] if self.width > 1 else out[at, 0]


def _share(count: np.ndarray, context: np.ndarray, discount: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted share of a gram in its context, with what the discounts spare given to the lower order."""
    total = np.maximum(context[:, 0], 1)
    spare = np.where(context[:, 0] > 0, context[:, 1:] @ discount[1:] / total, 1.0)
    return (count - discount[np.minimum(count, 3)]) / total + spare * lower


@dataclass
class Words:
    """Numbers and training counts of known words."""

    folder: str
    bits: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = Table(f"{self.folder}/word", self.bits, 2).find(hashes)
        return np.where(found[:, 0] > 0, word_number(found[:, 1], _bucket(hashes, self.bits), self.bits),
                        UNKNOWN), found[:, 0]


def word_number(rank: np.ndarray, bucket: np.ndarray | int, bits: int) -> np.ndarray:
    """A number above 0 for the word of this rank in its bucket."""
    return ((rank.astype(np.int64) << bits | bucket) + 1).astype(np.uint64)


@dataclass
class Model:
    """Files of counts below ``folder`` and the discounts of words, pairs and trigrams."""

    folder: str
    places: Places
    discounts: list[np.ndarray]
    n_tokens: int
    n_words: int
    n_pairs: int
    n_kinds: np.ndarray

    def _find(self, name: str, keys: np.ndarray, width: int = 1) -> np.ndarray:
        return Table(f"{self.folder}/{name}", self.places.bits, width).find(keys)

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and training count of each token."""
        return Words(self.folder, self.places.bits).find(hashes)

    def probabilities(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        """Probability of each third token after the two before it, all by number."""
        if not self.n_tokens:
            return np.ones(len(third))
        key, pair, context = self.places.key, _join(second, third), _join(first, second)
        one, two, three = self.discounts
        follows = self._find("follows", texts.mix(third))
        word = ((follows - one[np.minimum(follows, 3)]) / self.n_pairs
                + (one[1:] * self.n_kinds).sum() / self.n_pairs / (self.n_words + 1))
        after_pair = _share(self._find("pair", key(second, pair, pair)), self._find("after_word", texts.mix(second), 4), two, word)
        stats = np.zeros((len(third), 4), np.int64)
        frequent, keys = self.places.spread(second), key(second, context, context)
        for name, rows in (("after_pair", np.flatnonzero(~frequent)), ("after_frequent", np.flatnonzero(frequent))):
            stats[rows] = self._find(name, keys[rows], 4)
        rest = np.flatnonzero(stats[:, 0] == 0)  # contexts seen once are not stored
        seen = (self._find("pair", key(first[rest], context[rest], context[rest])) > 0) | (second[rest] == BEGIN)
        stats[rest[seen], :2] = 1
        return _share(self._find("trigram", key(second, pair, _join(context, third))), stats, three, after_pair)


def _batches(batches: Iterator[pa.RecordBatch], words: Words | None = None) -> Iterator[list[np.ndarray]]:
    """Token hashes of a text column, or numbers of its trigrams as three arrays, ``_BATCH_TOKENS`` at a time."""
    held, size = [], 0
    for batch in batches:
        for part in texts.slices(batch["text"]):
            third, bounds = tokens(part)
            found = [third]
            if words:
                third, _ = words.find(third)
                second = before(third, bounds)
                found = [before(second, bounds), second, third]
            held.append(found)
            size += len(third)
            if size >= _BATCH_TOKENS:
                joined = [np.concatenate(x) for x in zip(*held, strict=True)]
                full = size - size % _BATCH_TOKENS
                for a in range(0, full, _BATCH_TOKENS):
                    yield [x[a:a + _BATCH_TOKENS] for x in joined]
                held, size = [[x[full:] for x in joined]], size - full
    if size:
        yield [np.concatenate(x) for x in zip(*held, strict=True)]


def train(docs: DataFrame, folder: str, buckets: int | None = None) -> Model:
    """Count the ``text`` column and write the model below ``folder``.

    Missing and empty texts count as one end each.  ``buckets`` defaults to
    the session's shuffle partitions; each is merged in memory by one task.
    """
    spark = docs.sparkSession
    wanted = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, int(np.ceil(np.log2(wanted))))
    column = docs.select(F.col("text").cast("string"))
    sums = pa.schema([("tokens", pa.int64()), ("words", pa.int64()), ("tally", pa.list_(pa.int64())),
                      ("pair_tally", pa.list_(pa.int64())), ("kinds", pa.list_(pa.int64())),
                      ("top", pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
                      ("part", pa.struct(list(_PART_ARROW)))])
    written = ("tokens long, words long, tally array<long>, pair_tally array<long>, kinds array<long>, "
               "top array<struct<word: long, n: long>>, part struct<bucket: long, kind: string, arrays: array<binary>>")

    def rows(found: list[dict], schema: pa.Schema = sums) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(found, schema)

    def merged(parts: DataFrame, merge) -> DataFrame:
        return parts.repartition(wanted, "bucket").sortWithinPartitions("bucket").mapInArrow(merge, written)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (found,) in _batches(batches):
            words, n = np.unique(found, return_counts=True)
            yield rows(list(_parts("word", _bucket(words, bits), words, n)), _PART_ARROW)

    def merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, kinds in _gathered(batches):
            words, n = _sum(*kinds["word"])
            order, rank = np.argsort(n, kind="stable")[::-1], np.empty(len(n), np.int64)
            rank[order] = np.arange(len(n))
            _write(folder, "word", bucket, words, np.column_stack([n.astype(np.int64), rank]))
            top = word_number(np.arange(min(len(n), _LISTED)), bucket, bits)
            yield rows([{"tokens": int(n.sum()), "words": len(words), "top": [
                {"word": int(w), "n": int(k)} for w, k in zip(top, n[order[:_LISTED]], strict=True)]}])

    merged(column.mapInArrow(count_words, _PART), merge_words).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    total = words.agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).first()
    n_tokens, n_words = total.tokens or 0, total.words or 0
    top = words.select(F.inline("top")).filter(F.col("n") * (_FREQUENT_PER_BUCKET * wanted) > n_tokens)
    frequent = np.array([x.word for x in top.collect()], np.uint64)  # at most 8 per bucket
    places = Places(bits, np.unique(np.append(frequent, BEGIN)))

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, mask = np.uint64(21), np.uint64((1 << 21) - 1)
        for grams in _batches(batches, Words(folder, bits)):
            words = np.unique(np.concatenate([grams[2], grams[0][:1], grams[1][:1], [BEGIN]]))
            first, second, third = (np.searchsorted(words, x).astype(np.uint64) for x in grams)
            packed, n = np.unique((second << width | third) << width | first, return_counts=True)
            first, third, second = words[packed & mask], words[packed >> width & mask], words[packed >> width >> width]
            pair = _join(second, third)
            bucket = _bucket(places.key(second, pair, pair), bits)
            order = np.argsort(bucket.astype(np.uint16) if bits <= 16 else bucket, kind="stable")
            yield rows(list(_parts("gram", *(x[order] for x in (bucket, first, second, third, n)))), _PART_ARROW)

    def merge_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, kinds in _gathered(batches):
            first, second, third, n = kinds["gram"]
            pair, context = _join(second, third), _join(first, second)
            keys = places.key(second, pair, _join(context, third))
            order = np.argsort(keys)
            start = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
            n, keys, pick = np.add.reduceat(n[order], start), keys[order[start]], order[start]
            _write(folder, "trigram", bucket, keys, n)
            second, third, pair, context = second[pick], third[pick], pair[pick], context[pick]
            frequent, stats = places.spread(second), _kinds(n)
            contexts = places.key(second, context, context)
            own, after = _sum(contexts[~frequent], stats[~frequent])
            _write(folder, "after_pair", bucket, own[after[:, 0] > 1], after[after[:, 0] > 1])
            pairs, at, before_pair = np.unique(places.key(second, pair, pair), return_index=True, return_counts=True)
            _write(folder, "pair", bucket, pairs, before_pair)
            yield rows([{"tally": _tally(n), "pair_tally": _tally(before_pair)}])
            for kind, keys, values in (("after_frequent", contexts[frequent], stats[frequent]),
                                       ("after_word", second[at], _kinds(before_pair)),
                                       ("follows", third[at], np.ones((len(at), 1), np.int64))):
                keys, values = _sum(keys, values)
                to = _bucket(keys if kind == "after_frequent" else texts.mix(keys), bits)
                order = np.argsort(to, kind="stable")
                yield rows([{"part": x} for x in _parts(kind, to[order], keys[order], *values[order].T)])

    def merge_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, kinds in _gathered(batches):
            for kind, (keys, *values) in kinds.items():
                keys, values = _sum(keys if kind == "after_frequent" else texts.mix(keys), np.column_stack(values))
                stored = values[:, 0] > 1 if kind == "after_frequent" else np.ones(len(keys), bool)
                _write(folder, kind, bucket, keys[stored], values[stored])
                if kind == "follows":
                    yield rows([{"tally": _tally(values[:, 0]), "kinds": _kinds(values[:, 0]).sum(axis=0).tolist()}])

    def summed(name: str, column: str, size: int) -> np.ndarray:
        found = spark.read.parquet(f"{folder}/{name}").agg(*[F.sum(F.col(column)[i]) for i in range(size)]).first()
        return np.array([x or 0 for x in found], np.int64)

    merged(column.mapInArrow(count_grams, _PART), merge_grams).write.parquet(f"{folder}/grams")
    parts = spark.read.parquet(f"{folder}/grams").filter("part is not null").select("part.*")
    merged(parts, merge_contexts).write.parquet(f"{folder}/contexts")
    kinds = summed("contexts", "kinds", 4)
    tallies = summed("contexts", "tally", 4), summed("grams", "pair_tally", 4), summed("grams", "tally", 4)
    return Model(folder, places, [discounts(x.tolist()) for x in tallies], n_tokens, n_words, int(kinds[0]), kinds[1:])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of each ``doc_id, text`` row, beside that of an additive word model.

    Perplexity is ``10 ** (-score / n_tokens)``.  Missing and empty texts are
    their end alone.  A model of no texts gives every text probability 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch["text"]):
                found, bounds = tokens(part)
                third, count = model.words(found)
                second = before(third, bounds)
                chance = model.probabilities(before(second, bounds), second, third)
                base = np.log10((count + ADDED) / (model.n_tokens + ADDED * (model.n_words + 1)))
                first = bounds[:-1]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, part.rows), pa.array(np.diff(bounds)),
                     pa.array(np.add.reduceat((count > 0).astype(np.int64), first)),
                     pa.array(np.full(part.rows, model.n_tokens)),
                     pa.array(np.add.reduceat(base, first)), pa.array(np.add.reduceat(np.log10(chance), first))],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Model every document's text on nine tenths of them; the rest show how well it predicts new text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train(docs.filter(~held_out), job_dir(spark, "language_model"))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                     "base_score", "score")
