"""The risk of unplanned care predicts people it did not learn from."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import Observation
from pyspark.sql import functions as F

from registrum.plans.forecast import unplanned_care_risk


def test_risk_ranks_and_matches_held_out_outcomes(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = unplanned_care_risk(spark, folder).toPandas()
    assert found.person_id.is_unique and found.risk.between(0, 1).all()
    new = found[found.held_out]
    ill, well = new[new.unplanned].risk.to_numpy(), new[~new.unplanned].risk.to_numpy()
    assert len(ill) >= 50 and len(well) >= 50
    ahead = (ill[:, None] > well).mean() + (ill[:, None] == well).mean() / 2
    assert ahead >= 0.65, ahead
    assert 1 / 1.5 <= new.risk.mean() / new.unplanned.mean() <= 1.5
    want = duckdb.sql(f"""
        with recs as (
          select id, sk_patient_id from '{folder}/patient.parquet'
          qualify row_number() over (partition by id order by lds_start_date_time desc) = 1
        ), events as (
          select sk_patient_id from '{folder}/apc_spell.parquet'
          where spell_admission_method like '2%' and start_date between date '2025-04-01' and date '2026-03-31'
          union select sk_patient_id from '{folder}/hospital_attendance.parquet'
          where setting = 'emergency' and attendance_date between date '2025-04-01' and date '2026-03-31')
        select distinct person_id from events join recs using (sk_patient_id)
        join '{folder}/patient_person.parquet' p on p.patient_id = recs.id""").fetchall()
    assert set(found[found.unplanned].person_id) <= {x for x, in want}


def test_risk_of_odd_tables_is_defined(spark, data_root):
    found = unplanned_care_risk(spark, os.path.join(data_root, "odd"))
    assert found.filter("risk is null or unplanned is null").isEmpty()


def test_risk_works_in_a_session_that_observed_rows(spark, small_dir):
    spark.range(3).observe(Observation("seen"), F.count(F.lit(1)).alias("n")).collect()
    found = unplanned_care_risk(spark, small_dir)
    assert found.agg(F.count_distinct("risk")).first()[0] > 1


def test_care_records_are_read_only_to_store_the_people(spark, small_dir):
    files = unplanned_care_risk(spark, small_dir).inputFiles()
    assert files and not any(small_dir in f for f in files)
