"""Operators on small hand-built rows, each checked against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from registrum.functions.codes import clean_icd10
from registrum.functions.dates import event_date, mid_month_date, week_ending_sunday
from registrum.operators.relational import latest, left_join_nullable_key, live_rows
from registrum.plans.history import episodes_frame

D = dt.date
TS = dt.datetime


def test_live_rows_keeps_latest_load_and_drops_deletes(spark):
    rows = [
        ("a", 1, TS(2024, 1, 1), None),      # superseded by the re-send below
        ("a", 2, TS(2024, 2, 1), None),
        ("b", 3, TS(2024, 1, 1), False),
        ("b", 3, TS(2024, 3, 1), True),      # delete re-sent later removes b
        ("c", 4, TS(2024, 1, 1), None),
        ("c", 4, TS(2024, 1, 1), None),      # exact copy
        ("d", 5, TS(2024, 5, 1), True),
    ]
    df = spark.createDataFrame(rows, "id string, v int, lds_start_date_time timestamp_ntz, "
                                     "lds_is_deleted boolean")
    got = sorted((r.id, r.v) for r in live_rows(df).collect())
    assert got == [("a", 2), ("c", 4)]


def test_latest_k_per_key_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("xyz"), rnd.randint(0, 5), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, d int, i int")
    got = sorted(tuple(r) for r in latest(df, ["k"], [F.col("d").desc(), F.col("i").desc()], k=2)
                 .collect())
    want = []
    for k in "xyz":
        group = sorted((r for r in rows if r[0] == k), key=lambda r: (-r[1], -r[2]))
        want.extend(group[:2])
    assert got == sorted(want)


def test_event_date_clamps_and_defaults(spark):
    rows = [(TS(2024, 5, 1, 10), TS(2024, 4, 1)),   # clinical after recorded -> recorded
            (TS(2024, 3, 1, 23, 59), TS(2024, 4, 1)),
            (None, TS(2024, 4, 1))]
    df = spark.createDataFrame(rows, "c timestamp_ntz, r timestamp_ntz")
    got = [r.d for r in df.select(event_date(F.col("c"), F.col("r")).alias("d")).collect()]
    assert got == [D(2024, 4, 1), D(2024, 3, 1), D(1900, 1, 1)]


def test_clean_icd10_variants(spark):
    raw = ["I10X", "E119", "J45.9", "K20-", " e11.9 ", "x", "", None, "C50X-"]
    df = spark.createDataFrame([(r,) for r in raw], "c string")
    got = [r.o for r in df.select(clean_icd10(F.col("c")).alias("o")).collect()]
    assert got == ["I10", "E11.9", "J45.9", "K20", "E11.9", None, None, None, "C50"]


def test_mid_month_and_week_ending(spark):
    df = spark.createDataFrame([(2023, 2, D(2024, 6, 5)), (2024, 2, D(2024, 6, 9)),
                                (2024, 13, D(2024, 6, 3))], "y int, m int, d date")
    got = df.select(mid_month_date(F.col("y"), F.col("m")).alias("mid"),
                    week_ending_sunday(F.col("d")).alias("we")).collect()
    assert [r.mid for r in got] == [D(2023, 2, 15), D(2024, 2, 15), None]
    assert [r.we for r in got] == [D(2024, 6, 2), D(2024, 6, 9), D(2024, 6, 2)]


def test_episodes_same_day_resolution_follows_onset(spark):
    rows = [(1, "c", D(2020, 1, 1), 0, "e1"), (1, "c", D(2020, 1, 1), 1, "e2"),
            (1, "c", D(2021, 1, 1), 0, "e3"), (1, "c", D(2021, 6, 1), 0, "e4"),
            (1, "c", D(2019, 1, 1), 1, "e0"),   # resolution before any onset is ignored
            (2, "c", D(2022, 1, 1), 0, "f1")]
    df = spark.createDataFrame(rows, "person_id long, condition string, event_date date, "
                                     "kind int, id string")
    got = sorted((r.person_id, r.episode_number, r.start_date, r.end_date, r.onset_events)
                 for r in episodes_frame(df).collect())
    assert got == [(1, 1, D(2020, 1, 1), D(2020, 1, 1), 1),
                   (1, 2, D(2021, 1, 1), None, 2),
                   (2, 1, D(2022, 1, 1), None, 1)]


def test_left_join_nullable_key_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None), (5, "z")],
                                 "i int, k string")
    right = spark.createDataFrame([("a", 10), ("b", 20), ("b", 21)], "k string, v int")
    got = sorted(tuple(r) for r in left_join_nullable_key(left, right, "k")
                 .select("i", "k", "v").collect())
    want = sorted(tuple(r) for r in left.join(right, "k", "left").select("i", "k", "v").collect())
    assert got == want


def test_live_rows_tie_on_load_time_keeps_the_copy_with_values(spark):
    rows = [("a", None, TS(2024, 1, 1)), ("a", 7, TS(2024, 1, 1)),   # copies tied on load time
            ("b", 3, TS(2024, 1, 1)), ("b", None, TS(2024, 1, 1))]
    df = spark.createDataFrame(rows, "id string, age int, lds_start_date_time timestamp_ntz")
    df = df.withColumn("lds_is_deleted", F.lit(None).cast("boolean"))
    got = sorted((r.id, r.age) for r in live_rows(df).collect())
    assert got == [("a", 7), ("b", 3)]


def test_scale_settings_size_partitions_from_input():
    from registrum.session import scale_settings

    big = scale_settings(100 * 1024 ** 4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = scale_settings(10 * 1024 ** 2, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
