"""Incremental tables: merges by key reproduce a full recomputation; repeats change nothing.

The observation rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from registrum.operators.incremental import VersionedTable, scd2_append, scd2_from_snapshots
from registrum.plans.measurements import merge_blood_pressure_readings, pair_blood_pressure
from registrum.operators.terminology import coded_events
from registrum.sources.schemas import CODESET, OBSERVATION, reading_schema
from registrum.sources.staging import live_observations_full

TS = dt.datetime
T0, T1 = TS(2026, 1, 5), TS(2026, 2, 5)


def _obs(spark, rows):
    full = []
    for i, (oid, person, when, code, value, loaded, deleted) in enumerate(rows):
        full.append((oid, f"r{person}", person, when, when, code, None, None, None, value, None,
                     None, None, deleted, loaded))
    return spark.createDataFrame(full, reading_schema(OBSERVATION))


def test_blood_pressure_merge_equals_full_recompute(spark, tmp_path):
    codes = spark.createDataFrame([("SYS_BP", "d", "s", "d", "n"), ("DIA_BP", "d", "di", "d", "n")],
                                  reading_schema(CODESET))
    a, b, c = TS(2025, 6, 1, 9), TS(2025, 7, 1, 9), TS(2025, 8, 1, 9)
    rows = [
        ("e1", 1, a, "s", 150.0, T0, None),
        ("e2", 1, a, "di", 80.0, T0, None),
        ("e3", 1, b, "s", 120.0, T0, None),          # diastolic for b arrives late
        ("e4", 1, b, "di", 70.0, T1, None),
        ("e5", 2, c, "s", 130.0, T0, None),
        ("e6", 2, c, "di", 85.0, T0, None),
        ("e6", 2, c, "di", 95.0, T1, None),          # corrected re-send
        ("e1", 1, a, "s", 150.0, T1, True),          # delete: reading a loses its systolic
        ("e7", 3, c, "s", 10.0, T1, None),           # implausible value, no reading
    ]
    obs = _obs(spark, rows)
    table = VersionedTable(spark, str(tmp_path / "bp"))
    merge_blood_pressure_readings(table, obs, codes, upper_bound=TS(2026, 1, 10))
    first = {(r.person_id, r.reading_time) for r in table.read().collect()}
    assert first == {(1, a), (2, c)}
    merge_blood_pressure_readings(table, obs, codes)
    merge_blood_pressure_readings(table, obs, codes)
    got = sorted(tuple(r) for r in table.read().collect())
    full = pair_blood_pressure(coded_events(live_observations_full(obs), codes, ["SYS_BP", "DIA_BP"]))
    assert got == sorted(tuple(r) for r in full.collect())
    assert [(r[0], r[1], r[2], r[3]) for r in got] == [(1, b, 120.0, 70.0), (2, c, 130.0, 95.0)]


def test_scd2_append_in_batches_equals_one_pass(spark):
    rows = [("p1", dt.date(2024, 1, d), g) for d, g in ((1, "F"), (3, "F"), (5, "M"), (9, "M"),
                                                         (12, "F"))]
    rows += [("p2", dt.date(2024, 1, 4), None), ("p2", dt.date(2024, 1, 10), None),
             ("p3", dt.date(2024, 1, 11), "U")]
    snaps = spark.createDataFrame(rows, "id string, run_date date, gender_code string")
    one_pass = sorted(tuple(r) for r in scd2_from_snapshots(snaps, "id", "run_date",
                                                            ["gender_code"]).collect())
    first = scd2_append(None, snaps.filter("run_date <= '2024-01-04'"), "id", "run_date",
                        ["gender_code"])
    second = scd2_append(first, snaps.filter("run_date > '2024-01-04'"), "id", "run_date",
                         ["gender_code"])
    assert sorted(tuple(r) for r in second.collect()) == one_pass
    assert [r for r in one_pass if r[0] == "p1"] == [
        ("p1", dt.date(2024, 1, 1), dt.date(2024, 1, 5), "F"),
        ("p1", dt.date(2024, 1, 5), dt.date(2024, 1, 12), "M"),
        ("p1", dt.date(2024, 1, 12), None, "F")]


def test_streaming_upsert_resumes_without_repeating(spark, tmp_path):
    from registrum.streaming.observations import merge_batch, start_observation_upsert

    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "target", "ckpt"))
    first = [("o1", 1, TS(2025, 1, 1), "c", 1.0, T0, None), ("o2", 1, TS(2025, 1, 2), "c", 2.0, T0, None)]
    second = [("o1", 1, TS(2025, 1, 1), "c", 5.0, T1, None),     # corrected re-send wins
              ("o2", 1, TS(2025, 1, 2), "c", 2.0, T1, True),     # delete keeps its flag
              ("o3", 2, TS(2025, 1, 3), "c", 3.0, T1, None)]
    _obs(spark, first).coalesce(1).write.parquet(f"{landing}/part1")
    q = start_observation_upsert(spark, f"{landing}/*", target, ckpt)
    q.awaitTermination()
    _obs(spark, second).coalesce(1).write.parquet(f"{landing}/part2")
    q = start_observation_upsert(spark, f"{landing}/*", target, ckpt)   # restart after a stop
    q.awaitTermination()
    table = VersionedTable(spark, target)
    got = sorted((r.id, r.result_value, r.lds_is_deleted) for r in table.read().collect())
    assert got == [("o1", 5.0, None), ("o2", 2.0, True), ("o3", 3.0, None)]
    last = table.latest_commit()
    assert merge_batch(table, _obs(spark, second), last["batch_id"]) is None   # a replay is skipped
    assert table.latest_commit()["version"] == last["version"]


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_appended_runs_leave_stored_files_alone(spark, tmp_path):
    from registrum.operators.incremental import append_periods, incremental_upsert

    rows = [("a", 1, T0), ("b", 2, T0), ("a", 3, T1), ("c", 4, T1)]
    source = spark.createDataFrame(rows, "id string, v int, loaded timestamp_ntz")
    table = VersionedTable(spark, str(tmp_path / "upsert"))
    incremental_upsert(table, source, ["id"], "loaded", upper_bound=TS(2026, 1, 10))
    before = _files(tmp_path / "upsert")
    for _ in range(2):
        incremental_upsert(table, source, ["id"], "loaded")
        assert sorted((r.id, r.v) for r in table.read().collect()) == [("a", 3), ("b", 2), ("c", 4)]
    assert before.items() <= _files(tmp_path / "upsert").items()
    table.append(source.limit(0), ["id"], "loaded", most_parts=2)
    assert len(table.latest_commit()["paths"]) == 1
    assert sorted((r.id, r.v) for r in table.read().collect()) == [("a", 3), ("b", 2), ("c", 4)]

    periods = VersionedTable(spark, str(tmp_path / "periods"))
    built = []

    def build(todo):
        built.append(list(todo))
        return spark.createDataFrame([(p, p * 10) for p in todo], "period int, v int")

    append_periods(spark, periods, build, "period", [1, 2])
    before = _files(tmp_path / "periods")
    for _ in range(2):
        append_periods(spark, periods, build, "period", [1, 2, 3])
    assert built == [[1, 2], [3]] and before.items() <= _files(tmp_path / "periods").items()
    assert sorted(r.v for r in periods.read().collect()) == [10, 20, 30]
    append_periods(spark, periods, build, "period", [1, 2, 3], full_refresh=True)
    assert built[-1] == [1, 2, 3] and periods.read().count() == 3


def test_daily_history_keeps_one_version_a_day(spark):
    from registrum.operators.incremental import daily_history

    def day(n, **status):
        return spark.createDataFrame(list(status.items()), "person string, status string"), dt.date(2026, 3, n)

    history = None
    for now, run in [day(1, a="never", b="ex"), day(3, a="current", b="ex"), day(3, a="ex", b="ex"), day(4, a="ex", b="ex")]:
        history = daily_history(history, now, "person", run, ["status"])
    assert sorted((r.person, r.valid_from.day, r.valid_to and r.valid_to.day, r.status) for r in history.collect()) == [
        ("a", 1, 2, "never"), ("a", 3, None, "ex"), ("b", 1, None, "ex")]


def test_stored_status_history_equals_one_pass(spark, small_dir):
    from registrum.plans.context import Context
    from registrum.plans.history import person_status_daily_history, status_history

    found = person_status_daily_history(spark, small_dir, since="2025-06-30", runs=("2026-03-31", "2026-03-31"))
    stored = {(r.person_id, r.status) for r in found.filter("is_current").collect()}
    whole = status_history(Context(spark, small_dir), "2026-03-31").filter("valid_to is null")
    assert stored == {(r.person_id, r.status) for r in whole.collect()} and stored
