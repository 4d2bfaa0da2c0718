"""Vector codes, packed sequences and the Merkle manifest, compared with plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrum.llm import manifest, packing, vector_codes


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"


# ------------------------------------------------------------------ vector codes


def _plain_codes(rows, entries=16, rounds=6):
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    grid = [[[math.floor(4096 * x) for x in v[i * len(v) // 8:(i + 1) * len(v) // 8]] for i in range(8)]
            for _, v, _ in kept]
    books = [[list(v[p]) for v in grid[:entries]] for p in range(8)]

    def far(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))

    def assign():
        return [[min(range(len(books[p])), key=lambda e: (far(v[p], books[p][e]), e)) for p in range(8)] for v in grid]

    for _ in range(rounds):
        chosen = assign()
        for p in range(8):
            for e in range(len(books[p])):
                own = [v[p] for v, c in zip(grid, chosen, strict=True) if c[p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    chosen = assign()
    out = []
    for (key, _, label), v, c in zip(kept, grid, chosen, strict=True):
        out.append((key, "".join(f"{x:02x}" for x in c), sum(far(v[p], books[p][c[p]]) for p in range(8)), label))
    return out, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 5, 300])
def test_vector_codes_match_plain_python(spark, n):
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0, 0.3), 2) for _ in range(16)], i % 3 or None) for i in range(n)]
    rows += rows[:2]
    rows += [(900, None, 1), (901, [None] * 16, 1), (902, [float("nan")] * 16, 1), (903, [float("inf")] * 16, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    codes, books = vector_codes.compress(df, _scratch())
    found = vector_codes.with_group_error(codes).collect()
    plain, digest = _plain_codes([(k, v and [None if x is None else float(np.float32(x)) for x in v], g)
                                  for k, v, g in rows])
    assert sorted((r.vec_id, r.code, r.error, r.label or 0) for r in found) == sorted(
        (k, c, e, g or 0) for k, c, e, g in plain)
    assert vector_codes.digest(books) == digest
    total = {}
    for _, _, error, label in plain:
        total[label] = total.get(label, 0) + error
    assert all(r.label_error == total[r.label] for r in found)


def test_vector_codes_keep_other_columns_and_odd_lengths(spark):
    rows = [(None, [0.5, 0.25, 1.0], "a"), (2, [0.0, 0.0, 0.0], "b"), (3, [1.0, 2.0], "c"), (4, [1e30, 0.0, 0.0], "d")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    codes, books = vector_codes.compress(df, _scratch())
    found = {r.vec_id: r for r in codes.collect()}
    assert set(found) == {None, 2} and all(r.error == 0 for r in found.values())
    assert vector_codes.decode(found[None].code, books)[:3].tolist() == [0.5, 0.25, 1.0]


# ------------------------------------------------------------------ packing


def _fewest(items, limit):
    """Fewest sequences by trying every arrangement of a few pieces."""
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for j in {r: j for j, r in enumerate(rooms)}.values():
            if rooms[j] >= items[i]:
                place(i + 1, [*rooms[:j], rooms[j] - items[i], *rooms[j + 1:]])
        place(i + 1, [*rooms, limit - items[i]])

    place(0, [])
    return best


def _count(items):
    return {x: items.count(x) for x in items}


def test_packing_is_complete_and_as_small_as_possible():
    rng = random.Random(5)
    for _ in range(150):
        limit = rng.choice([10, 20, 50])
        items = sorted((rng.randint(1, limit) for _ in range(rng.randint(0, 9))), reverse=True)
        packed = packing.pack_lengths(_count(items), limit)
        used = [x for filling, times in packed for x, each in filling for _ in range(each * times)]
        assert sorted(used) == sorted(items)
        assert all(sum(x * each for x, each in filling) <= limit for filling, _ in packed)
        assert sum(times for _, times in packed) == _fewest(items, limit)


def test_search_improves_on_best_fit():
    items = [6, 6, 5, 5, 5, 4, 4, 4, 3, 3, 3]  # best fit leaves gaps here; 48 units fit four sequences of 12
    counts = _count(items)
    assert sum(t for _, t in packing.best_fit(counts, 12)) >= 4
    assert sum(t for _, t in packing.pack_lengths(counts, 12)) == 4


def test_packing_large_counts_stays_near_the_bound():
    rng = random.Random(1)
    counts = {rng.randint(1, 1024): rng.randint(1, 10 ** 9) for _ in range(600)}
    packed = packing.pack_lengths(counts)
    total = {}
    for filling, times in packed:
        for length, each in filling:
            total[length] = total.get(length, 0) + each * times
    assert total == counts
    assert sum(t for _, t in packed) <= packing.least_sequences(counts, 1024) * 1.001


def test_packed_documents_hold_every_token_once(spark):
    from registrum.llm import encoding

    rng = random.Random(2)
    texts = ["", None, "one", "two words", "x" * 3000, " ".join(str(rng.random()) for _ in range(900))]
    texts += [" ".join(rng.choice(["tree", "sea", "ö", "blue"]) for _ in range(rng.randint(1, 300))) for _ in range(60)]
    rows = [(i if i != 7 else None, x, "clash") for i, x in enumerate([*texts, "one"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(4)
    placed = packing.place_pieces(packing.cut_documents(docs, _scratch(), limit=256), limit=256).cache()
    found = placed.collect()
    ids = {}
    for r in sorted(found, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.piece)):
        assert r.start == len(ids.get(r.doc_id, b"")) // 4 and len(r.ids) == 4 * r.length
        assert r.length == 256 or r.piece == 0
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    path = encoding.default_tokenizer()
    for key, text, _ in rows:
        assert ids[key] == np.append(encoding.encode_batch(path, [text])[0], 2).astype("<u4").tobytes()
    by_sequence = itertools.groupby(sorted(found, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id)
    joined = {}
    for sequence, own in by_sequence:
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
            joined[sequence] = joined.get(sequence, b"") + bytes(r.ids)
        assert end <= 256
    assert {r.sequence_id: bytes(r.ids) for r in packing.sequences(placed).collect()} == joined


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.place_pieces(packing.cut_documents(docs, _scratch())).count() == 0


# ------------------------------------------------------------------ manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def _plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def _plain_steps(levels, at):
    for level in levels[:-1]:
        low = at - at % 3
        yield level[low:at], level[at + 1:low + 3]
        at //= 3


def _plain_manifest(rows, change):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
    trees = [_plain_tree([_leaf(r) for r in groups[name]]) for name in names]
    upper = _plain_tree([t[-1][0] for t in trees])
    out = []
    for g, name in enumerate(names):
        for i, row in enumerate(groups[name]):
            node, proof = _leaf(change(row)), ""
            for before, after in [*_plain_steps(trees[g], i), *_plain_steps(upper, g)]:
                node, proof = _hash(*before, node, *after), proof + "".join(before + after)
            out.append((row[0], _leaf(row), trees[g][-1][0], upper[-1][0], _hash(proof), node, node == upper[-1][0]))
    return out


@pytest.mark.parametrize("height", [1, 2, 7])
@pytest.mark.parametrize("sizes", [[], [1], [1, 1], [40, 1, 9, 27, 28]])
def test_manifest_matches_plain_python(spark, height, sizes):
    names = [None, "web", "", "böoks", "code"]
    rows = [(100 * g + i, names[g], "en" if i % 4 else None, i, None if i % 7 == 3 else f"line\n{i}" if i % 2 else "ü")
            for g, size in enumerate(sizes) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(3)
    changed = {"text": F.when(F.col("doc_id") % 3 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))}
    found = manifest.build(docs, _scratch(), changed=changed, height=height).collect()

    def change(row):
        return (*row[:4], row[4].replace("\n", "") if row[0] % 3 == 0 and row[4] else row[4])

    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, _hash(*(x for s in r.steps for x in s)), r.folded,
                   r.folded == r.root) for r in found) == sorted(_plain_manifest(rows, change))
    assert all((r.copies[-1:] or [r.folded]) == [r.folded] for r in found)


def test_manifest_with_missing_and_repeated_keys(spark):
    rows = [(None, "a", "x"), (1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = manifest.build(docs, _scratch(), columns=("doc_id", "text")).collect()
    assert len(found) == 5 and len({r.root for r in found}) == 1
    assert all(r.folded == r.root and not r.copies for r in found)
