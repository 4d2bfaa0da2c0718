"""Rule-table cohorts, period joins, ranks and metric models against plain Python.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from registrum.operators import metrics
from registrum.operators.relational import rank_by_score
from registrum.plans import registers
from registrum.sources.schemas import COHORT_RULE

DAY0 = dt.date(2020, 1, 1)


def _day(n):
    return None if n is None else DAY0 + dt.timedelta(days=n)


def _rule(n, **limits):
    row = {"rule_id": f"r{n}", "campaign_id": "c", "cohort": f"k{n}", "option_no": 1, "cluster_id": "A", "undone_by": None,
           "from_date": None, "to_date": dt.date(2026, 3, 31), "min_dates": 1, "max_dates": None, "latest_n": None,
           "min_value": None, "max_value": None, "min_age_months": None, "max_age_months": None} | limits
    return tuple(row[f.name] for f in COHORT_RULE.fields)


def _periods(rng, n, keys=4):
    rows = []
    for i in range(n):
        start = rng.randrange(1500)
        rows.append((rng.randrange(keys), f"v{i:02}", start, None if rng.random() < 0.2 else start + rng.randrange(900)))
    return rows


def _covers(start, end, day):
    return start <= day and (end is None or day < end)


def test_ranks_share_places(spark):
    df = spark.createDataFrame([("a", 5), ("b", 3), ("c", 5), ("d", 1)], "id string, score int")
    assert {r.id: r.place for r in rank_by_score(df, "score", "place").collect()} == {"a": 1, "c": 1, "b": 3, "d": 4}


def test_metric_models_resolve_measures_and_links(spark):
    visits = spark.createDataFrame([(1, "x", 2.0), (2, "x", 4.0), (3, "y", None)], "id int, site string, cost double")
    sites = spark.createDataFrame([("x", 7)], "site string, region_id int")
    regions = spark.createDataFrame([(7, "north")], "region_id int, region string")
    model = metrics.SemanticModel(
        rows=visits, measures={"n": F.count(F.lit(1)), "cost": F.sum("cost")},
        derived={"mean": metrics.Derived(("cost", "n"), F.try_divide), "double": metrics.Derived(("mean",), lambda x: x * 2),
                 "loop": metrics.Derived(("loop",), lambda x: x)},
        links={"site": metrics.Link(sites, "site"), "region": metrics.Link(regions, "region_id", through="site")},
        dimensions={"region": metrics.Dimension("region", link="region", missing="none"), "site": metrics.Dimension("site")})
    assert {(r.region, r.double) for r in metrics.metrics(model, ["double"], ["region"]).collect()} == {
        ("north", 6.0), ("none", None)}
    assert [tuple(r) for r in metrics.metrics(model, ["n"], ["site"], where={"region": "north"}).collect()] == [("x", 2)]
    for bad in (["loop"], ["absent"]):
        with pytest.raises(ValueError):
            metrics.metrics(model, bad, ["site"])


def test_copd_register_reaches_each_rule(spark, write_tables):
    t = dt.datetime

    def event(person, code, day, value=None):
        return {"person_id": person, "patient_id": f"p{person}", "mapped_concept_code": code, "result_value": value,
                "clinical_effective_date": day, "date_recorded": day}

    joined = [{"person_id": 3, "patient_id": "p3", "episode_of_care_start_date": t(2025, 9, 1)}]
    folder = write_tables({
        "codeset": [{"cluster_id": "COPD_DX", "code": "dx"}, {"cluster_id": "COPD_RES", "code": "res"}],
        "codeset_programme": [{"cluster_id": "FEV1_FVC", "code": "ratio"}],
        "observation": [event(1, "dx", t(2010, 1, 1)), event(2, "dx", t(2024, 1, 1)), event(3, "dx", t(2024, 1, 1)),
                        event(4, "dx", t(2024, 1, 1)), event(5, "dx", t(2010, 1, 1)), event(5, "res", t(2012, 1, 1)),
                        event(5, "dx", t(2025, 1, 1)), event(6, "dx", t(2010, 1, 1)), event(6, "res", t(2012, 1, 1))],
        "observation_programme": [event(2, "ratio", t(2024, 3, 1), 0.6), event(3, "ratio", t(2025, 10, 1), 0.5),
                                  event(4, "ratio", t(2024, 2, 1), 0.8)],
        "episode_of_care": joined,
        "patient": [{"id": f"p{i}", "birth_year": 1950, "birth_month": 1} for i in range(1, 7)],
        "patient_person": [{"patient_id": f"p{i}", "person_id": i} for i in range(1, 7)],
    })
    found = {r.person_id: (r.rule_number, r.index_date.year) for r in registers.copd_register(spark, folder).collect()}
    assert found == {1: (1, 2010), 2: (2, 2024), 3: (3, 2024), 4: (4, 2024), 5: (4, 2025), 6: (1, 2010)}
