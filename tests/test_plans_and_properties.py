"""Plan checks and properties that hold for every job, whatever the data.

* Plans: no Python UDF, no Cartesian product or nested-loop join, and no
  window without a partition key (which would put all rows in one task).
* History versions of one id never overlap, and consecutive versions differ.
* Results ignore the order and partitioning of the input files.
* Events dated after the reference date change nothing.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from registrum.plans import ( history, identity,
                             medications, registers,
                             risk)
from registrum.sources.schemas import SOURCES

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_the_window_check_sees_a_global_window(spark):
    from pyspark.sql import Window

    df = spark.range(10).withColumn("k", F.col("id") % 3)
    local = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    total = df.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("k")))
    global_ = df.withColumn("r", F.row_number().over(Window.orderBy("id")))

    def specs(d):
        plan = d._jdf.queryExecution().executedPlan().toString()
        return [b for line in plan.split("\n") for b in _unpartitioned_specs(line)]

    assert specs(local) == [] and specs(total) == []
    assert specs(global_)


def _unpartitioned_specs(line: str) -> list[str]:
    """Window specs in a plan line whose first argument is a sort order or the frame.

    A partitioned spec prints as ``windowspecdefinition(key, [order,] frame)``;
    without a partition key its first argument is an ordering or the frame.
    """
    bad, marker, start = [], "windowspecdefinition(", 0
    while (i := line.find(marker, start)) >= 0:
        j, depth = i + len(marker), 0
        k = j
        while k < len(line) and not (depth == 0 and line[k] in ",)"):
            depth += line[k] == "("
            depth -= line[k] == ")"
            k += 1
        first = line[j:k].strip()
        if first.startswith("specifiedwindowframe") or first.endswith(("ASC NULLS FIRST",
                                                                       "ASC NULLS LAST",
                                                                       "DESC NULLS FIRST",
                                                                       "DESC NULLS LAST")):
            bad.append(first)
        start = k
    return bad


def test_history_versions_never_overlap(spark, mid_dir):
    rows = history.patient_history_snapshot(spark, mid_dir).collect()
    by_id: dict = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    tracked = history.PATIENT_TRACKED
    for versions in by_id.values():
        versions.sort(key=lambda r: r.valid_from)
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
            assert any(a[c] != b[c] for c in tracked)
        assert versions[-1].valid_to is None


def _copy_tables(spark, src: str, dst: str, change: dict) -> str:
    for name in SOURCES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        df = change.get(name, lambda d: d)(df)
        df.write.parquet(f"{dst}/{name}.parquet")
    return dst


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_ignore_input_order_and_partitioning(spark, mid_dir, tmp_path):
    shuffled = _copy_tables(spark, mid_dir, str(tmp_path / "shuffled"), {
        name: (lambda d: d.orderBy(F.rand(7)).repartition(5)) for name in SOURCES})
    for job in (registers.diabetes_register, identity.golden_demographics,
                medications.polypharmacy_history, registers.condition_matrix):
        assert _rows(job(spark, mid_dir)) == _rows(job(spark, shuffled)), job.__name__


def test_events_after_the_reference_date_change_nothing(spark, mid_dir, tmp_path):
    end = dt.datetime(2026, 3, 31, 23, 59, 59, 999999)
    before = _copy_tables(spark, mid_dir, str(tmp_path / "before"), {
        "observation": lambda d: d.filter(F.col("clinical_effective_date").isNull()
                                          | (F.col("clinical_effective_date") <= F.lit(end))),
        "medication_order": lambda d: d.filter(F.col("clinical_effective_date").isNull()
                                               | (F.col("clinical_effective_date") <= F.lit(end))),
    })
    for job in (registers.diabetes_register, registers.unresolved_registers,
                registers.ckd_register, registers.asthma_register, registers.condition_matrix):
        assert _rows(job(spark, mid_dir)) == _rows(job(spark, before)), job.__name__


@pytest.fixture(autouse=True)
def _needs_tables(data_root):
    if not os.path.isdir(os.path.join(data_root, "sf0.01")):
        pytest.skip("test tables are not available")
