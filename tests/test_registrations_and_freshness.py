"""Registration status rules, fresh reads within a session, costs and display keys, on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from registrum.functions.codes import clean_icd10, display_key
from registrum.plans import activity, history, identity, registers

START = dt.datetime(2020, 1, 1)


def _people(*ids):
    return {"patient": [{"id": f"rec{p}", "sk_patient_id": p, "birth_year": 1980, "birth_month": 1,
                         "gender_code": "F"} for p in ids],
            "patient_person": [{"patient_id": f"rec{p}", "person_id": p} for p in ids]}


def test_open_episode_without_status_is_kept_and_left_is_dropped(spark, write_tables):
    episodes = [{"patient_id": f"rec{p}", "person_id": p, "episode_of_care_start_date": START,
                 "episode_status_source_code": status} for p, status in ((1, None), (2, "Left"), (3, "Registered"))]
    base = write_tables({**_people(1, 2, 3), "episode_of_care": episodes})
    assert {r.person_id for r in identity.registrations(spark, base).collect()} == {1, 3}


def test_a_replaced_source_file_is_seen_in_the_same_session(spark, write_tables):
    code = {"cluster_id": "DEM_DX", "code": "c1"}
    event = {"patient_id": "rec1", "person_id": 1, "mapped_concept_code": "c1", "clinical_effective_date": START}
    base = write_tables({**_people(1), "codeset": [code], "observation": [event]})

    def affected() -> int:
        return registers.condition_matrix(spark, base).filter("n_conditions > 0").count()

    assert affected() == 1
    empty = spark.read.parquet(f"{base}/observation.parquet").limit(0).toPandas()
    spark.createDataFrame(empty, spark.read.parquet(f"{base}/observation.parquet").schema).write.mode(
        "overwrite").parquet(f"{base}/observation.parquet")
    assert affected() == 0


def test_long_ids_keep_distinct_display_keys_and_long_codes_stay_whole(spark):
    ids = ["1234567890", "9934567890", "7"]
    rows = spark.createDataFrame([(x,) for x in ids], "id string").select(display_key(F.col("id"))).collect()
    assert len({r[0] for r in rows}) == 3
    code = "A" * 1500
    assert spark.range(1).select(clean_icd10(F.lit(code))).first()[0] == code[:3] + "." + code[3:]


def test_missed_appointments_cost_their_planned_length_at_base_prices(spark, write_tables):
    visit = {"person_id": 1, "patient_id": "rec1", "organisation_code": "P1", "schedule_id": "s",
             "practitioner_in_role_id": "r", "national_slot_category_name": "General Consultation Routine",
             "practitioner_role_group": "GP", "contact_mode_source_code": "Face to Face",
             "start_date": dt.datetime(2021, 5, 4, 9), "planned_duration": 90, "actual_duration": 0,
             "appointment_status_code": "Did Not Attend"}
    base = write_tables({**_people(1), "appointment": [visit]})
    row = activity.appointment_costs(spark, base).first()
    assert float(row.dna_cost_gbp) == 333.0
    assert row.dna_cost_then_gbp < row.dna_cost_gbp


def test_an_incomplete_later_delete_removes_the_event(spark, write_tables):
    event = {"id": "e1", "patient_id": "rec1", "person_id": 1, "mapped_concept_code": "c1",
             "clinical_effective_date": START}
    delete = {**event, "date_recorded": None, "lds_is_deleted": True,
              "lds_start_date_time": dt.datetime(2026, 2, 1)}
    base = write_tables({**_people(1), "observation": [event, delete, {**event, "id": "e2"}]})
    assert [r.id for r in history.stage_observations(spark, base).collect()] == ["e2"]
