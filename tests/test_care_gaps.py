"""Care-gap, programme and register rules, on rows each test builds.

Every person, code and date in these tests is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from registrum.plans import care_gaps, organisations, registers, risk

TS = dt.datetime


def person(pid: int, birth_year: int, gender: str = "F", birth_month: int = 6):
    return ({"id": f"rec{pid}", "sk_patient_id": pid, "gender_code": gender,
             "birth_year": birth_year, "birth_month": birth_month},
            {"patient_id": f"rec{pid}", "person_id": pid})


def obs(pid: int, code: str, when: TS, value=None, **extra):
    row = {"patient_id": f"rec{pid}", "person_id": pid, "mapped_concept_code": code,
           "clinical_effective_date": when, "date_recorded": when, "result_value": value}
    row.update(extra)
    return row


def code(cluster: str, c: str, description: str = "x"):
    return {"cluster_id": cluster, "code": c, "code_description": description}


def people(*specs):
    pats, links = zip(*[person(*s) for s in specs])
    return {"patient": list(pats), "patient_person": list(links)}


def test_foot_check_status(spark, write_tables):
    codes = [code("DIAB_DX", "d1"), code("FOOTEXAM_COD", "fl", "Examination of left foot"),
             code("FOOTEXAM_COD", "fr", "Examination of right foot"),
             code("FOOTEXAM_COD", "fb", "Diabetic foot examination"),
             code("AMPR_COD", "ar", "Amputation of right foot"), code("FEDEC_COD", "dec")]
    day, old = TS(2025, 11, 1), TS(2024, 1, 1)
    ob = [obs(p, "d1", TS(2015, 1, 1)) for p in range(1, 8)]
    ob += [obs(1, "fl", day), obs(1, "fr", day),
           obs(2, "fl", day), obs(2, "ar", TS(2010, 1, 1)),
           obs(3, "fl", day),
           obs(4, "fb", day),
           obs(5, "dec", day),
           obs(7, "fb", old),                                   # outside the 12 months
           obs(6, "fb", day, id="gone"),
           obs(6, "fb", day, id="gone", lds_is_deleted=True,    # the delete re-sent later wins
               lds_start_date_time=TS(2026, 2, 1))]
    base = write_tables({**people(*[(p, 1960) for p in range(1, 8)]), "codeset": codes,
                         "observation": ob})
    got = {r.person_id: r.status for r in care_gaps.foot_check_status(spark, base).collect()}
    assert got == {1: "complete", 2: "complete", 3: "partial", 4: "complete", 5: "declined",
                   6: "not_done", 7: "not_done"}


def test_programme_pathway_progress(spark, write_tables):
    codes = [code(c, c.lower()) for c in ("NDPP_REF", "NDPP_START", "NDPP_COMPL", "NDPP_DECL",
                                          "CR_REF", "CR_ASSESS", "PR_REF", "PR_DECL")]
    ob = [obs(1, "ndpp_ref", TS(2024, 1, 1)), obs(1, "ndpp_compl", TS(2024, 6, 1)),
          obs(1, "ndpp_compl", TS(2024, 6, 1)),                   # a copy counts once
          obs(2, "cr_ref", TS(2025, 1, 1)), obs(2, "cr_assess", TS(2025, 1, 11)),
          obs(3, "pr_ref", TS(2025, 3, 1)), obs(3, "pr_decl", TS(2025, 4, 1)),
          obs(4, "ndpp_decl", TS(2025, 4, 1))]                    # declined without a stage
    base = write_tables({**people((1, 1970), (2, 1950), (3, 1950), (4, 1980)),
                         "codeset": codes, "observation": ob})
    rows = {(r.person_id, r.programme): r
            for r in care_gaps.programme_pathway_progress(spark, base).collect()}
    assert set(rows) == {(1, "diabetes_prevention"), (2, "cardiac_rehabilitation"),
                         (3, "pulmonary_rehabilitation")}
    r1 = rows[(1, "diabetes_prevention")]
    assert (r1.furthest_stage, r1.next_action, r1.skipped_stages, r1.days_between_stages) == \
        ("completed", "none_completed", ["started"], [152])
    r2 = rows[(2, "cardiac_rehabilitation")]
    assert (r2.furthest_stage, r2.next_action, r2.days_between_stages) == \
        ("assessed", "await_started", [10])
    assert rows[(3, "pulmonary_rehabilitation")].next_action == "none_declined"


def test_valproate_safety_actions(spark, write_tables):
    codes = [code("VALPROATE_DRUG", "vp"), code("VALP_ARAF", "araf"), code("VALP_PPP", "ppp"),
             code("VALP_REVIEW", "rev"), code("PREG", "preg"), code("DELIV", "deliv")]
    issue = TS(2026, 1, 10)
    orders = [{"patient_id": f"rec{p}", "person_id": p, "mapped_concept_code": "vp",
               "clinical_effective_date": issue} for p in (1, 2, 3, 4, 5)]
    orders.append({"patient_id": "rec6", "person_id": 6, "mapped_concept_code": "vp",
                   "clinical_effective_date": TS(2024, 1, 10)})     # exposure too old
    ob = [obs(1, "preg", TS(2026, 1, 1)), obs(1, "deliv", TS(2024, 1, 1)),
          obs(2, "araf", TS(2025, 12, 1)), obs(2, "ppp", TS(2025, 12, 1)),
          obs(2, "rev", TS(2025, 12, 1)),
          obs(4, "araf", TS(2024, 12, 1))]                          # acknowledgement expired
    base = write_tables({**people((1, 1996), (2, 1996), (3, 1986, "M"), (4, 1996), (5, 1960),
                                  (6, 1996)),
                         "codeset": codes, "observation": ob, "medication_order": orders})
    got = {r.person_id: (r.priority, r.action, r.pregnancy_alert)
           for r in care_gaps.valproate_safety_actions(spark, base).collect()}
    assert got == {1: (1, "urgent_review_pregnant", True), 2: (5, "no_action", False),
                   3: (4, "specialist_review_overdue", False),
                   4: (2, "annual_risk_acknowledgement_missing", False),
                   5: (4, "specialist_review_overdue", False)}


def test_org_hierarchy_and_attribution(spark):
    orgs = spark.createDataFrame(
        [("p1 ", "Practice one", "Practice", "ICB|B1|N1"), ("P2", "Practice two", "practice", "ICB|B2"),
         ("N1", "Network one", "pcn", "ICB|B1"), ("B1", "Borough one", "borough", "ICB"),
         ("B2", "Borough two", "borough", "ICB"), ("ICB", "Board", "icb", "")],
        "org_code string, org_name string, org_type string, ancestor_path string")
    h = {r.practice_code: r for r in organisations.org_hierarchy_frame(orgs).collect()}
    assert (h["P1"].pcn_code, h["P1"].borough_code, h["P1"].icb_code) == ("N1", "B1", "ICB")
    assert (h["P2"].pcn_code, h["P2"].borough_code) == (None, "B2")
    regs = spark.createDataFrame(
        [(1, "P1", dt.date(2020, 1, 1), None), (2, "P2", dt.date(2020, 1, 1), dt.date(2021, 1, 1)),
         (3, "P9", dt.date(2020, 1, 1), None)],
        "person_id long, practice_code string, start_date date, end_date date")
    geo = spark.createDataFrame([(1, "L2"), (2, "L2"), (3, "L1"), (4, None)],
                                "person_id long, lsoa_code string")
    pb = organisations.org_hierarchy_frame(orgs).selectExpr("practice_code", "borough_code as borough")
    lb = spark.createDataFrame([("L1", "B1"), ("L2", "B2"), ("L3", None)],
                               "lsoa_code string, borough string")
    got = sorted((r.person_id, r.borough, r.is_registered_in_borough, r.is_resident_in_borough)
                 for r in organisations.attribute_population_frame(regs, geo, pb, lb).collect())
    assert got == [(1, "B1", True, False), (1, "B2", False, True), (2, "B2", False, True),
                   (3, "B1", False, True)]


def test_risk_tiers_are_exclusive(spark, write_tables):
    codes = [code("DIAB_DX", "d1"), code("HBA1C_IFCC", "hb"), code("HYP_DX", "h1")]
    ob = [obs(1, "d1", TS(2015, 1, 1)), obs(1, "hb", TS(2026, 1, 1), 80.0),
          obs(1, "hb", TS(2025, 1, 1), 40.0),
          obs(2, "d1", TS(2015, 1, 1)), obs(2, "hb", TS(2026, 2, 1), 60.0), obs(2, "h1", TS(2016, 1, 1)),
          obs(3, "d1", TS(2015, 1, 1)), obs(3, "hb", TS(2020, 1, 1), 90.0)]   # reading too old
    base = write_tables({**people((1, 1960), (2, 1960), (3, 1960)), "codeset": codes,
                         "observation": ob})
    rows = risk.risk_stratification_tiers(spark, base).collect()
    got = {(r.person_id, r.condition): r.tier for r in rows}
    assert len(got) == len(rows)
    assert got == {(1, "diabetes"): "high", (1, "overall"): "high",
                   (2, "diabetes"): "medium", (2, "hypertension"): "unknown",
                   (2, "overall"): "medium", (3, "diabetes"): "unknown", (3, "overall"): "unknown"}


def test_more_registers(spark, write_tables):
    from registrum.plans.registers import more_registers

    codes = [code(c, c.lower()) for c in ("PAD_DX", "CAN_DX", "RA_DX", "EPIL_DX", "EPIL_DRUG",
                                          "OST_DX", "FRAG_FRAC", "DXA_TSCORE", "EFI_SCORE",
                                          "LD_DX", "LD_RES", "AST_DX", "AST_DRUG")]
    ob = [obs(1, "pad_dx", TS(2010, 1, 1)),
          obs(2, "can_dx", TS(2001, 1, 1)),                      # cancer before 2003-04-01 only
          obs(3, "ra_dx", TS(1975, 1, 1)), obs(3, "ra_dx", TS(2020, 1, 1)),  # first at age 15
          obs(4, "epil_dx", TS(2015, 1, 1)),
          obs(5, "ost_dx", TS(2020, 1, 1)), obs(5, "frag_frac", TS(2019, 1, 1)),
          obs(5, "dxa_tscore", TS(2019, 2, 1), -2.7),
          obs(6, "efi_score", TS(2025, 1, 1), 0.30), obs(6, "efi_score", TS(2024, 1, 1), 0.05),
          obs(7, "ld_dx", TS(2020, 1, 1)), obs(7, "ld_res", TS(2021, 1, 1)),   # resolved
          obs(8, "ld_dx", TS(2020, 1, 1)), obs(9, "ast_dx", TS(2024, 1, 1))]
    orders = [{"patient_id": "rec4", "person_id": 4, "mapped_concept_code": "epil_drug",
               "clinical_effective_date": TS(2026, 1, 5)},
              {"patient_id": "rec9", "person_id": 9, "mapped_concept_code": "ast_drug",
               "clinical_effective_date": TS(2026, 1, 5)}]
    base = write_tables({**people((1, 1950), (2, 1950), (3, 1960), (4, 1980), (5, 1960),
                                  (6, 1940), (7, 2000), (8, 2015), (9, 2014)),
                         "codeset": codes, "observation": ob, "medication_order": orders})
    got = {(r.person_id, r.register): (r.on_register, r.detail)
           for r in more_registers(spark, base).collect()}
    assert got == {
        (1, "pad"): (True, None), (2, "cancer"): (False, None),
        (3, "rheumatoid_arthritis"): (False, None), (4, "epilepsy"): (True, None),
        (5, "osteoporosis"): (True, None), (6, "frailty"): (True, "moderately_frail"),
        (7, "learning_disability"): (False, None),
        (7, "learning_disability_under_14"): (False, None),
        (8, "learning_disability"): (True, None),
        (8, "learning_disability_under_14"): (True, None),
        (9, "asthma_under_18"): (True, None)}


def test_programme_events_fold_statuses_within_a_date(spark, write_tables):
    codes = [code(c, c.lower()) for c in ("NDPP_OFFER", "NDPP_DECL", "NDPP_START", "PR_OFFER")]
    day, later = TS(2025, 5, 1), TS(2025, 6, 1)
    ob = [obs(1, "ndpp_offer", day), obs(1, "ndpp_decl", day),       # declined beats offered
          obs(1, "ndpp_start", later), obs(1, "ndpp_decl", later),   # attended beats declined
          obs(2, "pr_offer", day), obs(2, "pr_offer", TS(2027, 1, 1))]   # after the reference date
    base = write_tables({**people((1, 1960), (2, 1950)), "codeset": codes, "observation": ob})
    got = sorted((r.person_id, r.programme, r.event_date, r.status, r.n_codes)
                 for r in care_gaps.programme_events(spark, base).collect())
    assert got == [(1, "diabetes_prevention", day.date(), "declined", 2),
                   (1, "diabetes_prevention", later.date(), "attended", 2),
                   (2, "pulmonary_rehabilitation", day.date(), "offered", 1)]


def test_events_of_the_programme_feed_count(spark, write_tables):
    folder = write_tables({
        **people((1, 1960), (2, 1960)), "codeset": [code("DIAB_DX", "d1")],
        "observation": [obs(1, "d1", TS(2020, 1, 1)), obs(2, "d1", TS(2020, 1, 1))],
        "codeset_programme": [code("FOOTEXAM_COD", "f1", "Foot examination, left and right foot"),
                              code("NDPP_OFFER", "n1"), code("PAD_DX", "p1")],
        "observation_programme": [obs(1, "f1", TS(2026, 1, 5)), obs(2, "n1", TS(2026, 1, 5)),
                                  obs(2, "p1", TS(2026, 1, 5))]})
    feet = {r.person_id: r.status for r in care_gaps.foot_check_status(spark, folder).collect()}
    assert feet == {1: "complete", 2: "not_done"}
    assert [r.person_id for r in care_gaps.programme_events(spark, folder).collect()] == [2]
    assert [(r.person_id, r.register) for r in registers.more_registers(spark, folder).collect()] == [(2, "pad")]
