"""Priority scores of one made-up person, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from registrum.plans.priority import priority_scores


def test_scores_add_up(spark, write_tables):
    t, d = dt.datetime, dt.date

    def seen(n, setting, code=None, specialty=None, provider="A"):
        return {"attendance_id": f"a{n}", "setting": setting, "sk_patient_id": 7, "provider_code": provider,
                "attendance_date": d(2026, 1, n), "attendance_code": code, "treatment_function_code": specialty}

    wait = {"sk_patient_id": 7, "treatment_function_code": "100", "week_ending_date": d(2026, 3, 29), "submission_id": 1}
    folder = write_tables({
        "patient": [{"id": "p1", "sk_patient_id": 7, "birth_year": 1950, "birth_month": 1},
                    {"id": "p2", "sk_patient_id": 8, "birth_year": 1950, "birth_month": 1}],
        "patient_person": [{"patient_id": "p1", "person_id": 1}, {"patient_id": "p2", "person_id": 2}],
        "hospital_attendance": [seen(1, "outpatient", "5", "100"), seen(2, "outpatient", "6", "100"),
                                seen(3, "outpatient", "5", "110", "B"), seen(4, "outpatient", "3", "120", "C"),
                                seen(5, "emergency"), seen(6, "emergency"), seen(6, "emergency")],
        "appointment": [{"person_id": 1, "patient_id": "p1", "start_date": t(2026, 2, 1), "appointment_status_code": "Finished"}],
        "apc_spell": [{"visit_occurrence_id": "s1", "sk_patient_id": 7, "start_date": d(2026, 1, 1), "end_date": d(2026, 1, 3)}],
        "waiting_list": [{"pathway_id": "w1", "provider_code": "A"} | wait, {"pathway_id": "w2", "provider_code": "B"} | wait],
        "codeset_programme": [{"cluster_id": "LANG_OTHER", "code": "lang"}],
        "observation_programme": [{"person_id": 1, "patient_id": "p1", "mapped_concept_code": "lang",
                                   "clinical_effective_date": t(2020, 1, 1), "date_recorded": t(2020, 1, 1)}],
    })
    (found,) = priority_scores(spark, folder).collect()
    assert found.person_id == 1
    assert found.activation == pytest.approx(12 / 11 / 2 - 1 + 5 + 5)
    assert found.coordination == pytest.approx(2 * 2 + 1 + 2 * (3 + 3) - 4 - 2 - 2 + 3 + 2)
    assert found.treatment == pytest.approx(2 - 2 - 76 / 5)
