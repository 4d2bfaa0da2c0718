"""Toxicity: a support vector machine on a string kernel, with Nyström landmarks.

The kernel compares two words by their common subsequences of three
characters, each weighted down by the gaps it spans.  Inserted characters
(``i-d-i-o-t``, ``i d i o t``) and new endings therefore leave a word close to
the insult it hides.  One such word makes a text toxic, however long it is.

A second kernel compares whole texts by the word beginnings they share, with
their counts.  It finds what only repetition makes toxic: words that stand once
in many harmless texts too.  A text is as toxic as the worse of both says.

The decision is linear in a word's subsequences, so the landmarks and their
weights fold into one table with an entry per subsequence; its size does not
depend on the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrum.llm import texts
from registrum.session import job_dir

TRAINING_ROWS = 12_000
TASKS = 16
LANDMARKS = 160
ROUNDS = 4
DECAY = 0.7
WIDTH = 14
REACH = 7
SURE = 5
THRESHOLD = 0.3
KEPT_WORDS = 1_500_000
BEGINNINGS = (5, 6, 7, 8)
MARKS = 256

_CLASSES = 64
# Letters have classes of their own, after 0 (no character) and 1 (word start); all signs are one class, so
# any of them may be put between letters.  Digits and the bytes of other letters share the rest.
_CLASS = (np.arange(256) % 35 + 29).astype(np.int64)
_CLASS[:0x30] = _CLASS[0x3A:0x61] = _CLASS[0x7B:0x80] = 28
_CLASS[0x61:0x7B] = np.arange(2, 28)
_TRIPLES = [(x, DECAY ** (x[2] - x[0] + 1)) for x in combinations(range(WIDTH + 1), 3) if x[2] - x[0] <= REACH]


def grid(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Character classes of spans, and the span of each row; a long span fills overlapping rows that cover it."""
    step = WIDTH // 2
    rows = np.maximum(1, -(-(ends - starts - step) // step))
    span = np.repeat(np.arange(len(starts)), rows)
    shift = (np.arange(len(span)) - np.repeat(np.cumsum(rows) - rows, rows)) * step
    at = (starts[span] + shift)[:, None] + np.arange(WIDTH)
    inside = at < ends[span][:, None]
    out = np.zeros((len(span), WIDTH + 1), np.int64)
    out[:, 0] = shift == 0
    out[:, 1:] = np.where(inside, _CLASS[data[np.minimum(at, len(data) - 1)]] if len(data) else 0, 0)
    return out, span


def _subsequences(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code and gap weight of each subsequence of each row; weight 0 where the row is too short."""
    for (i, j, k), weight in _TRIPLES:
        code = (rows[:, i] * _CLASSES + rows[:, j]) * _CLASSES + rows[:, k]
        yield code, np.where((rows[:, i] > 0) & (rows[:, k] > 0), weight, 0.0)


def kernel(rows: np.ndarray, table: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
    """Inner products of rows, scaled to length 1, with the columns of a subsequence table.

    ``places`` gives the table's row of each code, where it does not have one for every code.
    """
    total = np.zeros((len(rows), *table.shape[1:]))
    square = np.full(len(rows), 1e-9)
    for code, weight in _subsequences(rows):
        total += table[code if places is None else places[code]] * (weight if table.ndim == 1 else weight[:, None])
        square += weight * weight
    return total / (np.sqrt(square) if table.ndim == 1 else np.sqrt(square)[:, None])


def landmark_table(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scaled subsequence weights of each landmark, one column each, for the codes they have.

    Returns the codes, the row of every possible code (the last, empty one for
    others) and the table.
    """
    codes = np.unique(np.concatenate([code[weight > 0] for code, weight in _subsequences(rows)]))
    places = np.full(_CLASSES ** 3, len(codes))
    places[codes] = np.arange(len(codes))
    table = np.zeros((len(codes) + 1, len(rows)), np.float32)
    square = np.zeros(len(rows))
    for code, weight in _subsequences(rows):
        np.add.at(table, (places[code], np.arange(len(rows))), weight)
        square += weight * weight
    table /= np.sqrt(np.maximum(square, 1e-9)).astype(np.float32)
    return codes, places, table


def beginnings(classes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first characters of each span, for every length it has, and the span of each hash."""
    long = [np.flatnonzero(ends - starts >= n) for n in BEGINNINGS]
    hashes = [texts.hash_spans(classes, starts[x], starts[x] + n) for x, n in zip(long, BEGINNINGS, strict=True)]
    return np.concatenate(hashes), np.concatenate(long)


@dataclass
class Repetition:
    """Weight of each marked word beginning, of a hundred words of text, and the offset of the decision."""

    marks: np.ndarray
    weights: np.ndarray
    length: float
    bias: float

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are marks, and the mark of each."""
        at = np.minimum(np.searchsorted(self.marks, hashes), len(self.marks) - 1)
        known = np.flatnonzero(self.marks[at] == hashes)
        return known, at[known]

    def weigh(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """What each span of lower-case text adds to the decision on its text."""
        hashes, span = beginnings(_CLASS[data].astype(np.uint8), starts, ends)
        known, mark = self.find(hashes)
        return np.bincount(span[known], self.weights[mark], len(starts))

    def decide(self, sums: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Signed distance from the boundary of texts, by the sum over their words and the number of these."""
        return sums + self.length * words / 100 + self.bias


@dataclass
class Model:
    """Weight per subsequence, the offset of the decision on a word, and what repetition tells, if anything."""

    table: np.ndarray
    bias: float
    repetition: Repetition | None = None

    def judge(self, kinds: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Signed distance from the boundary for words given by their character classes."""
        found = [kernel(cells[i:i + 20_000].astype(np.int64), self.table) for i in range(0, len(cells), 20_000)]
        return np.concatenate([np.zeros(0), *found]) + self.bias

    def decide(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Signed distance from the boundary for each span of lower-case text; positive is toxic."""
        out = np.zeros(len(starts), np.float32)
        for low in range(0, len(starts), 20_000):
            rows, span = grid(data, starts[low:low + 20_000], ends[low:low + 20_000])
            worst = kernel(rows, self.table) + self.bias
            out[low:low + 20_000] = np.maximum.reduceat(worst, np.flatnonzero(np.diff(span, prepend=-1)))
        return out


def spans(part: texts.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and rows of the words of a slice, and of runs of three or more single characters."""
    words = texts.find_words(part)
    rows = words.rows()
    single = words.ends - words.starts == 1
    first = single & ~np.concatenate([[False], single[:-1] & (rows[1:] == rows[:-1])]) if len(words) else single
    last = single & ~np.concatenate([single[1:] & (rows[1:] == rows[:-1]), [False]]) if len(words) else single
    a, b = np.flatnonzero(first), np.flatnonzero(last)
    a, b = a[b - a >= 2], b[b - a >= 2]
    return (np.concatenate([words.starts, words.starts[a]]), np.concatenate([words.ends, words.ends[b]]),
            np.concatenate([rows, rows[a]]))


def _hinge(features: np.ndarray, sign: np.ndarray, ridge: float) -> np.ndarray:
    """Weights, the offset last, with the least squared hinge loss."""
    rows = np.column_stack([features, np.ones(len(features))])
    weight, ridge = np.zeros(rows.shape[1]), np.diag([len(rows) * ridge] * (rows.shape[1] - 1) + [1e-6])
    for _ in range(40):  # Newton steps over the examples within the margin
        inside = sign * (rows @ weight) < 1
        step = np.linalg.solve(rows[inside].T @ rows[inside] + ridge, rows[inside].T @ sign[inside])
        if np.allclose(step, weight, atol=1e-6):
            break
        weight = (step + weight) / 2 if weight.any() else step
    return weight


def _separate(examples: np.ndarray, sign: np.ndarray, landmarks: np.ndarray) -> Model:
    """Minimise the squared hinge loss over examples in the space the landmarks span."""
    codes, places, table = landmark_table(landmarks)
    features = np.concatenate([kernel(examples[i:i + 2000], table, places) for i in range(0, len(examples), 2000)])
    gram = kernel(landmarks, table, places)
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    project = vectors / np.sqrt(np.maximum(values, 1e-3))
    weight = _hinge(features @ project, sign, 2e-6)
    folded = np.zeros(_CLASSES ** 3, np.float32)
    folded[codes] = (table @ (project @ weight[:-1]).astype(np.float32))[:-1]
    return Model(folded, float(weight[-1]))


def _dissimilar(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending rows of the sample, their labels, and one row of each set that shares its least or greatest hash.

    The hashes are those of five words in a row; texts without as many have one of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts.slices(batch["text"]):
                words = texts.find_words(part)
                begins = texts.run_starts(words, 5)
                hashes = texts.runs(texts.hash_spans(part.data, words.starts, words.ends), 5)[begins]
                row = batch["row"].slice(part.first, part.rows)
                own = np.stack([texts.mix(row.to_numpy().astype(np.uint64) + np.uint64(1))] * 2)
                bounds = np.searchsorted(begins, words.bounds)
                some = np.flatnonzero(np.diff(bounds))
                if len(some):
                    own[0, some] = np.minimum.reduceat(hashes, bounds[some])
                    own[1, some] = np.maximum.reduceat(hashes, bounds[some])
                yield pa.RecordBatch.from_arrays([row, batch["toxic"].slice(part.first, part.rows),
                                                  *map(pa.array, own.view(np.int64))], ["row", "toxic", "low", "high"])

    found = sample.mapInArrow(run, "row long, toxic boolean, low long, high long").toArrow().sort_by("row")
    keep = np.zeros((2, len(found)), bool)
    for i, name in enumerate(["low", "high"]):
        keep[i, np.unique(found[name].to_numpy(), return_index=True)[1]] = True
    row = found["row"].to_numpy()
    return row, found["toxic"].to_numpy().astype(bool), row[keep.all(axis=0)]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[texts.Slice, np.ndarray, np.ndarray]]:
    """Lower-case slices of the sample with their row numbers and labels."""
    for batch in batches:
        row, toxic = batch["row"].to_numpy(), batch["toxic"].to_numpy(zero_copy_only=False).astype(bool)
        for part in texts.slices(batch["text"], 1 << 20):
            own = slice(part.first, part.first + part.rows)
            yield part.lower(), row[own], toxic[own]


def _repetition(sample: DataFrame, rows: np.ndarray, toxic: np.ndarray, distinct: np.ndarray
                ) -> tuple[Repetition | None, np.ndarray, np.ndarray]:
    """Learn from word beginnings that toxic texts repeat more often than clean ones.

    Also returns which texts it finds toxic, and the marks that some clean text
    has: one word with such a beginning proves nothing.
    """

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row, label in _parts(batches):
            starts, ends, own = spans(part)
            hashes, span = beginnings(_CLASS[part.data].astype(np.uint8), starts, ends)
            order = np.lexsort([hashes, own[span]])
            hashes, doc = hashes[order], own[span][order]
            first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]).astype(bool)
                                   | np.diff(doc, prepend=-1).astype(bool))
            first = first[(np.diff(np.append(first, len(doc))) > 1) & np.isin(row, distinct)[doc[first]]]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), pa.array(label[doc[first]])],
                                             ["mark", "toxic"])

    bad, good = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    odds = F.log(F.col("bad") / F.lit(float(toxic.sum())) * F.lit(float((~toxic).sum())) / (F.col("good") + 0.5))
    best = (sample.mapInArrow(again, "mark long, toxic boolean").groupBy("mark").agg(bad.alias("bad"), good.alias("good"))
            .filter(F.col("bad") >= SURE).withColumn("odds", odds).filter(F.col("odds") > np.log(4))
            .orderBy((F.col("bad") * F.col("odds")).desc(), "mark").limit(MARKS).select("mark").toArrow())
    marks = np.sort(best["mark"].to_numpy().astype(np.int64).view(np.uint64))
    if not len(marks):
        return None, np.zeros(len(toxic), bool), marks
    model = Repetition(marks, np.zeros(len(marks)), 0.0, 0.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row, _ in _parts(batches):
            starts, ends, own = spans(part)
            hashes, span = beginnings(_CLASS[part.data].astype(np.uint8), starts, ends)
            known, mark = model.find(hashes)
            features = np.zeros((part.rows, len(marks) + 1), np.float32)
            np.add.at(features, (own[span[known]], mark), 1)
            features[:, -1] = np.bincount(own, minlength=part.rows) / 100
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array([x.tobytes() for x in features], pa.binary())],
                                             ["row", "features"])

    table = sample.mapInArrow(count, "row long, features binary").toArrow().sort_by("row")
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(len(rows), -1)
    weight = _hinge(features, np.where(toxic, 1.0, -1.0), 1e-3)
    found = features @ weight[:-1] + weight[-1] >= 0
    common = marks[features[~toxic, :-1].any(axis=0)]
    return Repetition(marks, weight[:-2], float(weight[-2]), float(weight[-1])), found, common


def _kinds(part: texts.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and character classes of each distinct word of each text; a long word has several."""
    starts, ends, rows = spans(part)
    if not len(starts):
        return rows, np.zeros(0, np.uint64), np.zeros((0, WIDTH + 1), np.uint8)
    hashes = texts.hash_spans(part.data, starts, ends)
    _, first = np.unique(texts.runs(np.stack([hashes, rows.astype(np.uint64)], axis=1).ravel(), 2)[::2],
                         return_index=True)
    cells, span = grid(part.data, starts[first], ends[first])
    number = np.arange(len(span)) - np.searchsorted(span, span)
    kind = texts.runs(np.stack([hashes[first][span], number.astype(np.uint64)], axis=1).ravel(), 2)[::2]
    return rows[first][span], kind, cells.astype(np.uint8)


def _words(sample: DataFrame, distinct: np.ndarray, common: np.ndarray, folder: str) -> DataFrame:
    """Each distinct word with the numbers of toxic and clean texts that have it, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row, label in _parts(batches):
            doc, kind, cells = _kinds(part)
            own = np.isin(row, distinct)[doc]
            kind, first, back = np.unique(kind[own], return_index=True, return_inverse=True)
            cells, label = cells[own][first], label[doc[own]]
            plain = np.zeros(len(kind), np.int64)
            begun = np.flatnonzero(cells[:, 0] == 1)
            if len(common) and len(begun):
                hashes, span = beginnings(cells[:, 1:].ravel(), begun * WIDTH,
                                          begun * WIDTH + (cells[begun, 1:] > 0).sum(axis=1))
                plain[begun[np.unique(span[np.isin(hashes, common)])]] = 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(kind.view(np.int64)), pa.array([x.tobytes() for x in cells], pa.binary()),
                 *(pa.array(np.bincount(back[x], minlength=len(kind))) for x in (label, ~label)), pa.array(plain)],
                ["kind", "cells", "bad", "good", "plain"])

    (sample.mapInArrow(run, "kind long, cells binary, bad long, good long, plain long").groupBy("kind")
     .agg(F.min("cells").alias("cells"), F.sum("bad").alias("bad"), (F.sum("good") + F.max("plain")).alias("good"))
     .write.parquet(folder))
    return sample.sparkSession.read.parquet(folder)


@dataclass
class Words:
    """Distinct words by hash, with their characters, counts and how toxic they look."""

    kind: np.ndarray
    cells: np.ndarray
    bad: np.ndarray
    good: np.ndarray
    belief: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Words:
        cells = np.frombuffer(b"".join(table["cells"].to_pylist()), np.uint8).reshape(-1, WIDTH + 1)
        belief = table["belief"].to_numpy() if "belief" in table.column_names else np.zeros(len(table))
        return cls(table["kind"].to_numpy(), cells, table["bad"].to_numpy(), table["good"].to_numpy(), belief)

    def take(self, chosen: np.ndarray) -> Words:
        return Words(*(x[chosen] for x in (self.kind, self.cells, self.bad, self.good, self.belief)))

    def union(self, other: Words) -> Words:
        pairs = zip((self.kind, self.cells, self.bad, self.good, self.belief),
                    (other.kind, other.cells, other.bad, other.good, other.belief), strict=True)
        both = Words(*(np.concatenate(x) for x in pairs))
        return both.take(np.unique(both.kind, return_index=True)[1])


def _worst(sample: DataFrame, distinct: np.ndarray, words: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray]
           ) -> pa.Table:
    """The word of each text that ``judge``, given hashes and characters, finds the most toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, row, label in _parts(batches):
            doc, kind, cells = _kinds(part)
            own = np.isin(row, distinct)[doc]
            doc, kind, cells = doc[own], kind[own], cells[own]
            kinds, first, back = np.unique(kind, return_index=True, return_inverse=True)
            belief = judge(kinds, cells[first])[back]
            order = np.lexsort([kind, -belief, doc])
            best = order[np.flatnonzero(np.diff(doc[order], prepend=-1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[doc[best]]), pa.array(label[doc[best]]), pa.array(kind[best].view(np.int64)),
                 pa.array(belief[best].astype(float))], ["row", "toxic", "kind", "belief"])

    found = sample.mapInArrow(run, "row long, toxic boolean, kind long, belief double")
    return found.join(words, "kind").toArrow().sort_by("row")


def fit(labelled: DataFrame, scratch: str, landmarks: int = LANDMARKS, seed: int = 5) -> Model | None:
    """Learn from ``text, toxic`` rows; none without both labels.

    Only the text carries the label, and one insult is enough to earn it.  So
    each toxic text lends its worst word as a positive example: at first the
    one most tied to toxic texts, later the one the last model liked most.
    Clean texts lend the words that model took for insults, and some at random.
    Words of at least ``SURE`` toxic texts and no clean one are examples too;
    of texts that look copied from each other, only one counts.  Words that
    are toxic by repetition alone are no examples: single ones stand in clean
    texts.

    Spark reads the texts and counts their words.  The driver holds a few
    numbers per text and the chosen example words, never the texts.
    """
    (labelled.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                     F.col("toxic").cast("boolean").alias("toxic")).filter("toxic is not null")
     .repartition(TASKS, "text").sortWithinPartitions("text", "toxic")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{scratch}/sample"))
    sample = labelled.sparkSession.read.parquet(f"{scratch}/sample")
    rows, toxic, distinct = _dissimilar(sample)
    if toxic.all() or not toxic.any():
        return None
    repetition, found, common = _repetition(sample, rows, toxic, distinct)
    words = _words(sample, distinct, common, f"{scratch}/words")
    sure = Words.read(words.filter((F.col("good") == 0) & (F.col("bad") >= SURE)).toArrow())
    negatives = Words.read(words.filter("good > 0").orderBy(F.xxhash64("kind", F.lit(seed)), "kind").limit(8000).toArrow())
    tied = words.filter("bad >= 3").select("kind", F.log((F.col("bad") + 0.05) / (F.col("good") + 0.1)).alias("belief"))
    tied = tied.toArrow().sort_by("kind")
    known, tie = tied["kind"].to_numpy(), tied["belief"].to_numpy()

    def by_count(kinds: np.ndarray, cells: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(known, kinds.view(np.int64)), max(len(known) - 1, 0))
        return np.where(known[at] == kinds.view(np.int64), tie[at], -9.0) if len(known) else np.full(len(kinds), -9.0)

    rng = np.random.default_rng(seed)
    model, judge = None, by_count
    for _ in range(ROUNDS):
        table = _worst(sample, distinct, words, judge)
        worst, label = Words.read(table), table["toxic"].to_numpy()
        witness = worst.take(label).union(sure)
        witness = witness.take((witness.good == 0) & ((witness.bad >= 3) | (witness.belief > 0) & (model is not None)))
        if not len(witness.kind):
            if model is None and repetition is not None:
                model = Model(np.zeros(_CLASSES ** 3, np.float32), -1.0)
            return model and Model(model.table, model.bias, repetition)
        if model is not None:
            hard = worst.take(~label)
            hard = hard.take(np.unique(hard.kind, return_index=True)[1])
            negatives = negatives.union(hard.take(np.argsort(-hard.belief, kind="stable")[:4000]))
        negatives = negatives.take(~np.isin(negatives.kind, witness.kind))
        witness = witness.take(np.argsort(-witness.bad, kind="stable"))
        marks = np.concatenate([witness.cells[:landmarks // 2],
                                rng.permutation(witness.cells[landmarks // 2:])[:landmarks // 4],
                                rng.permutation(negatives.cells)[:landmarks // 4]])
        examples = np.concatenate([witness.cells, negatives.cells]).astype(np.int64)
        letters = examples[:len(witness.kind), 1:2 + WIDTH // 2]
        broken = np.ones((len(witness.kind), WIDTH + 1), np.int64)  # the same words with a sign after each letter
        broken[:, 1::2] = letters[:, :-1]
        broken[:, 2::2] = np.where(letters[:, 1:] > 0, _CLASS[0x2E], 0)
        sign = np.r_[np.ones(2 * len(witness.kind)), -np.ones(len(negatives.kind))]
        model = _separate(np.concatenate([broken, examples]), sign,
                          np.concatenate([broken[:landmarks // 2], marks.astype(np.int64)]))
        judge = model.judge
    table = _worst(sample, distinct, words, judge)
    worst, label = table["belief"].to_numpy(), table["toxic"].to_numpy()
    explained = found[np.searchsorted(rows, table["row"].to_numpy())]
    order = np.argsort(-worst)
    order = order[~(label & explained)[order] | (worst[order] >= 0)]  # without those repetition alone explains
    hits = np.cumsum(label[order])
    cut = int((hits / (np.arange(1, len(order) + 1) + hits[-1])).argmax())  # where the F1 score peaks
    after = worst[order[min(cut + 1, len(order) - 1)]]
    return Model(model.table, model.bias - float(worst[order[cut]] + after) / 2, repetition)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model | None:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).filter("toxic is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(chosen, "doc_id")
    return fit(found, job_dir(docs.sparkSession, "toxicity"))


def score(docs: DataFrame, model: Model | None, into: tuple[str, str] = ("score", "predicted")) -> DataFrame:
    """Add a score (0 to 1, higher: more toxic) and the verdict to each row of ``docs``, under the names ``into``.

    Missing and empty texts, and all texts without a model, score 0.  Columns
    of these names are replaced.  Workers remember the words they have judged,
    so repeated ones cost a lookup.
    """
    wide = docs.withColumns({into[0]: F.lit(0.0), into[1]: F.lit(0)})
    if model is None:
        return wide
    names = wide.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = np.zeros(0, np.uint64), np.zeros(0, np.float32)
        for batch in batches:
            worst = [np.zeros(0)]
            for part in texts.slices(batch["text"]):
                part = part.lower()
                starts, ends, rows = spans(part)
                kinds, first, back = np.unique(texts.hash_spans(part.data, starts, ends), return_index=True,
                                               return_inverse=True)
                at = np.searchsorted(known, kinds)
                old = np.append(known, np.uint64(0))[at] == kinds
                old[at == len(known)] = False
                own = np.zeros(len(kinds), np.float32)
                own[old] = values[at[old]]
                own[~old] = model.decide(part.data, starts[first[~old]], ends[first[~old]])
                if len(known) > KEPT_WORDS:
                    known, values = kinds, own
                else:
                    known = np.insert(known, at[~old], kinds[~old])
                    values = np.insert(values, at[~old], own[~old])
                texts_worst = np.full(part.rows, -np.inf)
                np.maximum.at(texts_worst, rows, own[back])
                if model.repetition is not None:
                    added = model.repetition.weigh(part.data, starts[first], ends[first])[back]
                    n = np.bincount(rows, minlength=part.rows)
                    whole = model.repetition.decide(np.bincount(rows, added, part.rows), n)
                    texts_worst = np.where(n > 0, np.maximum(texts_worst, whole), texts_worst)
                worst.append(texts_worst)
            odds = np.clip(5 * np.concatenate(worst), -700, 700) + np.log(THRESHOLD / (1 - THRESHOLD))
            out = {x: batch[x] for x in batch.schema.names}
            found = np.where(np.isneginf(np.concatenate(worst)), 0, 1 / (1 + np.exp(-odds)))
            out |= {into[0]: pa.array(found), into[1]: pa.array((found >= THRESHOLD).astype(np.int32))}
            yield pa.RecordBatch.from_arrays([out[x] for x in names], names)

    return wide.mapInArrow(run, wide.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, labels.filter(~held_out))
    found = score(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), model)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")
