"""The corpus pipeline on small tables with missing and repeated ids.  All texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from registrum.llm import near_duplicates, repeated_text, row_keys

PASSAGE = "the question of this made up benchmark asks which of twelve small boats came home first"


def _words(rng, n):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(8)
    folder = tmp_path_factory.mktemp("corpus")
    clean = [(i, _words(rng, 40), "web" if i % 3 else "books") for i in range(60)]
    toxic = [(100 + i, _words(rng, 39) + " grimwortface", "web") for i in range(20)]
    copies = [(200 + i, clean[0][1], "web") for i in range(3)]
    leaked = [(300, _words(rng, 20) + " " + PASSAGE, "books")]
    odd = [(None, _words(rng, 40), "web"), (None, _words(rng, 40), None), (7, _words(rng, 40), "web"),
           (None, clean[1][1], "web"), (400, None, "web"), (401, "", "books")]
    rows = [(*x, "en", 1, 0.5, 3) for x in [*clean, *toxic, *copies, *leaked, *odd]]
    schema = "doc_id long, text string, source string, lang string, row_key int, score double, copies int"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 1, 1) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder), rows


def test_each_stage_takes_out_what_it_should(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = Counter(rows)

    def left(stage):
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        return Counter(tuple(r) for r in found.collect())

    toxic = Counter(r for r in rows if r[1] and "grimwortface" in r[1])
    assert every - left(corpus_pipeline.drop_toxic) == toxic
    assert every - left(corpus_pipeline.drop_contaminated) == Counter(r for r in rows if r[1] and PASSAGE in r[1])
    gone = every - left(corpus_pipeline.drop_near_duplicates)
    texts = Counter(r[1] for r in rows if r[1])
    assert Counter(r[1] for r in gone.elements()) == {t: n - 1 for t, n in texts.items() if n > 1}
    mixed = left(corpus_pipeline.mix_sources)
    assert set(mixed) <= set(every) and max(mixed.values()) <= 3 * max(every.values())
    assert {r[:3] for r in mixed if r[0] is None} and len(mixed) > 20


def test_the_whole_pipeline_writes_tokens_of_what_is_left(spark, tables):
    folder, rows = tables
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in found}
    assert not ids & {*range(100, 120), 300} and len(ids & {0, 200, 201, 202}) <= 1
    assert sum(r.doc_id is None for r in found) >= 1
    assert len(ids) > 30 and all(r.n_tokens >= 1 for r in found)


def test_equal_rows_lose_no_copy_and_no_link(spark, tmp_path):
    text = _words(random.Random(3), 60)
    rows = [(5, text), (5, text), (None, text), (None, text), (9, text + " more"), (None, None), (2, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, str(tmp_path / "near")).collect()
    assert len(found) == 7 and sum(r.kept for r in found if r.n_shingles > 1) == 1
    assert {r.component_id for r in found if r.n_shingles > 1} == {5}
    cut = repeated_text.remove_repeats(docs, str(tmp_path / "cut")).collect()
    whole = [r for r in cut if r.n_bytes == len(text)]
    assert sorted(r.n_removed for r in whole) == [0] + [len(text)] * 3
    assert [r.doc_id for r in whole if not r.n_removed] == [5]


def test_row_keys_follow_the_ids(spark, tmp_path):
    docs = spark.createDataFrame([(3, "a"), (1, "b"), (3, "a"), (None, "c")], "doc_id long, text string")
    keyed, key = row_keys.keyed(docs, str(tmp_path / "keyed"))
    assert [r.doc_id for r in keyed.orderBy(key).collect()] == [1, 3, 3, None]
    assert len({r[key] for r in keyed.collect()}) == 4
    assert row_keys.keyed(docs.filter("doc_id = 1"), str(tmp_path / "plain"))[1] == "doc_id"
    assert row_keys.free_name(docs, "TEXT") == "TEXT_"
