"""Corpus operators against plain Python on small rows.

All texts are made up for the tests.  The odd rows hold missing and empty
texts, ties, repeated rows and columns whose names clash with results.
"""

from __future__ import annotations

import hashlib
import io
import math
import random
import string
import re
import zlib
from collections import Counter
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from registrum.llm import (decontamination, encoding, language_model, mixing, near_duplicates, repeated_text,
                           text_quality, texts, token_lengths, token_shards, toxicity, trees, warc)
from registrum.llm.wavelet import WaveletMatrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def _texts(seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    pool = ["tree", "Ärger", "river", "stone", "a", "of", "the", "12", "wind", "x-y", "cloud", "été"]
    plain = [" ".join(rng.choices(pool, k=rng.randint(1, 90))) for _ in range(40)]
    near = plain[0] + " " + " ".join(plain[1:6])
    copies = [near, near + " tail", near.replace("river", "lake", 1), near]
    return [*plain, *copies, None, "", "   ", "one", "Line one\nline two\nLine one\n" * 3, "word " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash", 1.0) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, score double")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _rows(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_words_and_hashes_match_plain_python():
    column = pa.array(_texts())
    found = []
    for part in texts.slices(column, 500):
        words = texts.find_words(part)
        hashes = texts.hash_spans(part.data, words.starts, words.ends)
        raw = part.data.tobytes()
        spelled = [raw[a:b].decode() for a, b in zip(words.starts, words.ends, strict=True)]
        assert len(set(zip(spelled, hashes.tolist(), strict=True))) == len(set(spelled))
        found += words.counts.tolist()
    assert found == [len(WORD.findall(t or "")) for t in _texts()]


def test_mixing_meets_targets_and_never_repeats_too_often(docs, empty, tmp_path):
    rows = mixing.copies(docs, str(tmp_path / "a")).collect()
    again = mixing.copies(docs.repartition(5), str(tmp_path / "b")).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    sizes = Counter()
    for i, t in enumerate(_texts()):
        sizes[f"s{i % 3}" if i % 7 else None] += len(WORD.findall(t or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, left, free = {}, sum(sizes.values()), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 3 * sizes[s]}
        for s in full or free:
            targets[s] = 3 * sizes[s] if full else level * weight[s]
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    for s in order:
        own = [r for r in rows if r.source == s]
        assert own[0].target == pytest.approx(targets[s]) and own[0].source_size == sizes[s]
        assert abs(sum(r.size * r.copies for r in own) - targets[s]) <= 2 * max(r.size for r in own)
    assert max(r.copies for r in rows) <= 3
    assert mixing.copies(empty, str(tmp_path / "c")).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 300, 2000).astype("<u4")
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert (matrix.decode() == ids).all()
    token = int(ids[7])
    places = np.flatnonzero(ids == token)
    assert [matrix.access(i) for i in range(50)] == ids[:50].tolist()
    assert matrix.rank(token) == len(places) and matrix.rank(token, 900) == (places < 900).sum()
    assert [matrix.select(token, k) for k in range(len(places))] == places.tolist()
    assert matrix.rank(5000) == 0 and len(WaveletMatrix.build(ids[:0]).decode()) == 0


def test_pieces_met_before_are_not_encoded_again(monkeypatch):
    path, column = encoding.default_tokenizer(), pa.array(["a word, and 12 more words", None, "more words"])
    whole = encoding.encode_batch(path, column.to_pylist())
    list(encoding.encode_column(path, column))
    added = encoding._tokenizer(path).get_added_tokens_decoder

    class WithoutModel:
        model = None
        get_added_tokens_decoder = staticmethod(added)

    monkeypatch.setattr(encoding, "_tokenizer", lambda path: WithoutModel)
    assert [x.tolist() for x in encoding.encode_column(path, column)] == [x.tolist() for x in whole]


def test_new_words_are_encoded_together_as_running_text(monkeypatch):
    path, tokenizer, sent = encoding.default_tokenizer(), encoding._tokenizer(encoding.default_tokenizer()), []
    letters = string.ascii_lowercase
    words = [f" é{a}{b}ü{c}" for a in letters for b in letters for c in "xyz"]
    column = pa.array(["".join(words[n:n + 900]) for n in range(0, 1500, 300)])
    whole = encoding.encode_batch(path, column.to_pylist())

    class Counting:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, rows, **options):
            sent.extend(rows)
            return tokenizer.encode_batch_fast(rows, **options)

    monkeypatch.setattr(encoding, "_tokenizer", lambda path: Counting())
    assert [x.tolist() for x in encoding.encode_column(path, column)] == [x.tolist() for x in whole]
    assert len(sent) <= 2


def test_forgetting_pieces_changes_no_ids(monkeypatch):
    path, rng = encoding.default_tokenizer(), random.Random(3)
    for remembered, few in ((40, 1000), (1000, 0)):
        monkeypatch.setattr(encoding, "_known", {})
        monkeypatch.setattr(encoding, "_REMEMBERED", remembered)
        monkeypatch.setattr(encoding, "_FEW", few)
        for size in (30, 10, 60, 1, 30):
            rows = [" ".join(f"{rng.choice('abé中')}{rng.randint(0, 50)}, {'long' * rng.randint(0, 12)}"
                             for _ in range(size))]
            found = list(encoding.encode_column(path, pa.array(rows)))
            assert [x.tolist() for x in found] == [x.tolist() for x in encoding.encode_batch(path, rows)]
            assert len(encoding._known[path][0]) <= remembered


def test_encoding_by_piece_equals_encoding_whole_texts():
    path, rng = encoding.default_tokenizer(), random.Random(8)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u2002", "\u3000", "\u0085", "é", "Ж", "中", "🙂", "it's", "'s", "12", "x",
             "!?", "\x1c", "\x7f", "\x00", "tree", " River"]
    rows = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)] + [None, "", " ", "a ", " a"]
    for column in (pa.array(rows), pa.array(rows).slice(7, 50), pa.array(["", None]), pa.array([], pa.string()),
                   pa.array([*rows[:99], "one<|endoftext|> two"])):
        whole = encoding.encode_batch(path, column.to_pylist())
        found = list(encoding.encode_column(path, column))
        assert [x.tolist() for x in found] == [x.tolist() for x in whole]


def test_token_shards_round_trip(docs, empty, tmp_path):
    manifest = token_shards.write_shards(docs, str(tmp_path / "a"), shard_tokens=300)
    found, start = _rows(token_shards.read_shards(manifest)), 0
    ids = encoding.encode_batch(encoding.default_tokenizer(), _texts())
    for i, own in enumerate(ids):
        own = np.append(own, np.uint32(2)).astype("<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    assert token_shards.read_shards(token_shards.write_shards(empty, str(tmp_path / "b"))).count() == 0


def test_token_lengths_answer_every_limit(docs, empty):
    lengths = [len(x) for x in encoding.encode_batch(encoding.default_tokenizer(), _texts())]
    rows = token_lengths.context_limits(token_lengths.length_histogram(docs)).collect()
    assert {r.n_tokens for r in rows} == set(lengths)
    for r in rows:
        assert r.truncated_tokens == sum(min(x, r.n_tokens) for x in lengths)
        assert r.longer_documents == sum(x > r.n_tokens for x in lengths)
        assert r.total_tokens == sum(lengths)
    assert token_lengths.context_limits(token_lengths.length_histogram(empty)).count() == 0


def test_archives_round_trip_and_damage_is_found(spark, tmp_path):
    pages = [(1, "http://a", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b", None), (4, "http://b", ""),
             (5, "http://c", "é" * 90_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(df, str(tmp_path / "a"))).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        assert (found[page].payload_bytes, found[page].payload_digest) == (len(data), warc.digest(data))
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    data = warc.record(1, "http://a", b"abc") + warc.record(2, "http://b", b"")
    assert len(list(warc.read_records(io.BytesIO(data)))) == 2
    with pytest.raises(warc.WarcError):
        list(warc.read_records(io.BytesIO(data[:-20])))
    assert warc.read_archives(warc.write_archives(df.limit(0), str(tmp_path / "b"))).count() == 0


def test_benchmark_windows_match_plain_python(spark, docs, tmp_path):
    rule = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    all_words = [rule.findall((t or "").translate(LOWER)) for t in _texts()]
    items = [("10", " ".join(all_words[40][5:30])), ("9", "one"), ("2", None), ("3", "!"), ("4", " ".join(["word"] * 12)),
             ("5", "never seen here at all in any of these texts ever")]
    windows = {k: [w[i:i + 10] for i in range(max(1, len(w) - 9))] if (w := rule.findall(t or "")) else []
               for k, t in ((k, (t or "").translate(LOWER)) for k, t in items)}
    table = spark.createDataFrame(items, "item_id string, text string")
    found = _rows(decontamination.find_contamination(docs, table, str(tmp_path)))
    for i, words in enumerate(all_words):
        hit, names = set(), set()
        for name, own in windows.items():
            for w in own:
                for k in range(len(words) - len(w) + 1):
                    if words[k:k + len(w)] == w:
                        hit |= set(range(k, k + len(w)))
                        names.add(name)
        sha = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        r = found[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(names), sha, bool(hit))


def test_proximity_matches_stay_within_a_document():
    hashes = np.array([1, 2, 9, 3, 1, 3], np.uint64)
    segment = decontamination.Segment.build(hashes, np.array([0, 4, 6]))
    assert segment.near(np.array([1, 3], np.uint64), 3).tolist() == [0, 4]
    assert segment.near(np.array([2, 1], np.uint64), 1).tolist() == [1]


def test_near_duplicates_match_plain_python(docs, empty, tmp_path):
    sets = []
    for t in _texts():
        w = WORD.findall((t or "").translate(LOWER))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = _rows(near_duplicates.near_duplicates(docs, str(tmp_path / "a")))
    assert [found[i].component_id for i in range(len(sets))] == group
    assert [found[i].n_shingles for i in range(len(sets))] == list(map(len, sets))
    assert near_duplicates.near_duplicates(empty, str(tmp_path / "b")).count() == 0


def test_likelihood_test_keeps_pairs_at_the_limit():
    def same(similarity: float) -> float:
        return 1 - 2 * float(near_duplicates._chance(np.array((1 - similarity) / 2)))

    n = near_duplicates.BANDS * near_duplicates.ROWS
    for limit in (0.8, 0.85):
        p, most = same(limit), int(n * same(limit - near_duplicates.SLACK))
        assert sum(math.comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(most + 1)) < 1e-7


def test_pipeline_drops_copies_from_four_fifths_similarity(spark, tmp_path):
    words = [f"w{i}" for i in range(104)]  # 100 shingles; 10 new words at the end leave 90 of 110, 81.8 %
    rows = [(1, " ".join(words)), (2, " ".join([*words[:94], *"abcdefghij"])), (3, " ".join(words[:60]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}
    strict = near_duplicates.near_duplicates(docs, str(tmp_path / "a"), 85)
    assert strict.filter("kept").count() == 3


def test_repeated_text_matches_plain_python(docs, empty, tmp_path):
    seen, found = set(), _rows(repeated_text.remove_repeats(docs, str(tmp_path / "a")))
    for i, t in enumerate(_texts()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        assert found[i].kept == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert found[i].n_removed == gone.sum()
    assert repeated_text.remove_repeats(empty, str(tmp_path / "b")).count() == 0


def _kneser_ney(texts_: list[list]) -> Callable[[tuple], float]:
    """Interpolated modified Kneser-Ney probability of the last of three tokens, by dictionaries."""
    grams = Counter(g for x in texts_ for g in zip(["^", "^", *x], ["^", *x], x, strict=False))
    pairs = Counter((v, w) for _, v, w in grams)
    follows = Counter(w for _, w in pairs)
    levels = [(c, language_model.discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]))
              for c in ({(w,): n for w, n in follows.items()}, pairs, grams)]
    kinds = len({w for x in texts_ for w in x})

    def chance(gram: tuple) -> float:
        if not gram:
            return 1 / (kinds + 1)
        counts, d = levels[len(gram) - 1]
        same = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not same:
            return chance(gram[1:])
        own = counts.get(gram, 0)
        return (own - d[min(own, 3)] + sum(d[min(n, 3)] for n in same) * chance(gram[1:])) / sum(same)

    return chance


def test_language_model_matches_plain_python(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["the", "The", "cat", "sat", "on", "mat", f"w{i}", "\u00e9t\u00e9"], k=rng.randint(1, 12))))
            for i in range(40)] + [(40, None), (41, ""), (42, "the the the the"), (42, "the the the the")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    model = language_model.train(frame, str(tmp_path / "a"), buckets=4)
    plain = _kneser_ney([[*WORD.findall((t or "").translate(LOWER)), None] for _, t in rows])
    new = [(100, "cat cat unseen the"), (101, "nothing known here"), (102, None)]
    both = spark.createDataFrame(rows + new, "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score(both, model).collect()}
    for i, t in rows + new:
        x = [*WORD.findall((t or "").translate(LOWER)), None]
        want = sum(math.log10(plain(g)) for g in zip(["^", "^", *x], ["^", *x], x, strict=False))
        assert found[i] == pytest.approx(want), t
    untrained = language_model.train(frame.limit(0), str(tmp_path / "b"), buckets=4)
    assert {r.score for r in language_model.score(both, untrained).collect()} == {0.0}


def test_language_model_sums_to_one(docs, tmp_path):
    model = language_model.train(docs, str(tmp_path), buckets=4)
    words = [[*WORD.findall((t or "").translate(LOWER)), None] for t in _texts()]
    count = Counter(w for x in words for w in x)
    total, kinds = sum(count.values()), len(count)
    for i, r in _rows(language_model.score(docs, model)).items():
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words[i])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[i]), len(words[i]), total)
        assert r.base_score == pytest.approx(base)
    spelled = sorted({w for w in count if w})
    data = np.frombuffer("".join(spelled).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in spelled])
    hashes = texts.hash_spans(data, np.append(0, ends[:-1]), ends)
    hashes, _ = model.words(hashes)
    every = np.concatenate([hashes, model.words(np.array([language_model.END, 77], np.uint64))[0]])  # 77: an unseen word
    begin = language_model.BEGIN
    for first, second in ((hashes[0], hashes[5]), (begin, begin), (begin, hashes[3]), (np.uint64(12345), hashes[1])):
        chance = model.probabilities(np.full(len(every), first), np.full(len(every), second), every)
        assert chance.sum() == pytest.approx(1.0)


def test_quality_counts_match_plain_python(docs):
    model = trees.fit(np.zeros((4, len(text_quality.FEATURES))), np.ones(4), np.zeros(len(text_quality.FEATURES)))
    found = _rows(text_quality.judge(docs, model))
    for i, t in enumerate(_texts()):
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_trees_learn_and_keep_their_constraint():
    rng = np.random.default_rng(2)
    rows = rng.random((3000, 2))
    labels = (rows[:, 0] + 0.1 * rng.standard_normal(3000) > 0.5).astype(float)
    model = trees.fit(rows, labels, np.array([1, 0]))
    assert ((model.score(rows) > 0.5) == labels).mean() > 0.85
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4)])
    assert all(b >= a - 1e-12 for a, b in pairwise(model.score(line)))


def test_toxicity_finds_hidden_insults(spark, tmp_path):
    rng = random.Random(4)
    calm = [" ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(30)) for _ in range(400)]
    rude = [x + " " + rng.choice(["blorkface", "wugbrain"]) for x in calm[:100]]
    labelled = [(x, i < 100) for i, x in enumerate(rude + calm[100:])]
    labelled = spark.createDataFrame([*labelled, (None, False), ("", False)], "text string, toxic boolean")
    model = toxicity.fit(labelled, str(tmp_path / "both"))
    rows = [(1, calm[200] + " blorkface"), (2, calm[201] + " b-l-o-r-k-f-a-c-e"), (3, calm[202]), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert [found[i].predicted for i in range(1, 6)] == [1, 1, 0, 0, 0]
    assert toxicity.fit(labelled.filter("not toxic"), str(tmp_path / "clean")) is None
    assert toxicity.fit(labelled.limit(0), str(tmp_path / "none")) is None
    assert toxicity.score(docs, None).filter("score = 0").count() == 5


def test_toxicity_finds_what_only_repetition_shows(spark, tmp_path):
    rng = random.Random(6)

    def made_up(low: int, high: int) -> str:
        words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(40)]
        words += ["grumfel" + "".join(rng.choices("aeioulnrst", k=4)) for _ in range(rng.randint(low, high))]
        return " ".join(rng.sample(words, len(words)))

    labelled = [(made_up(2, 5) if i < 100 else made_up(0, 1), i < 100) for i in range(600)]
    model = toxicity.fit(spark.createDataFrame(labelled, "text string, toxic boolean"), str(tmp_path / "sample"))
    rows = [(i, made_up(3, 5) if i < 20 else made_up(1, 1)) for i in range(40)]
    found = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert {r.doc_id for r in found.filter("predicted = 1").collect()} == set(range(20))
