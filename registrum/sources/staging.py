"""Staged (live) versions of the source tables.

Every job reads source tables through these functions, so the live-row rule
(latest load per record, soft deletes removed) is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrum.functions.codes import norm_unit
from registrum.functions.dates import event_date
from registrum.operators.relational import is_live, latest, left_join_nullable_key, live_rows
from registrum.sources import schemas

PLACEHOLDER_PATIENT_ID = "1"

STAGED_OBSERVATION_COLUMNS = [
    "id", "person_id", "patient_id", "mapped_concept_code", "event_date", "clinical_date",
    "date_recorded", "result_value", "unit", "episodicity_concept_id",
    "record_owner_organisation_code", "lds_start_date_time",
]


def split_schema_failures(df: DataFrame, schema) -> tuple[DataFrame, DataFrame]:
    """Split rows into those meeting the declared NOT NULL promises and the rest."""
    required = schemas.required_columns(schema)
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return df.filter(ok), df.filter(~ok)


def live_observations_full(observation: DataFrame) -> DataFrame:
    """Live observation versions (every source column but the display text) plus dates.

    The latest load per id wins; it is dropped when deleted, when it has no
    person or when it belongs to the placeholder record ``'1'``.  Adds
    ``event_date`` (clinical date, clamped to the recorded date, 1900-01-01
    when missing), ``clinical_date`` (raw clinical date) and ``unit``.
    """
    # The free-text display is the widest column and no job reads it; dropping it
    # before the deduplication keeps it out of the scan and the shuffle.
    live = live_rows(observation.drop("mapped_concept_display"))
    live = live.filter(F.col("person_id").isNotNull()
                       & (F.coalesce(F.col("patient_id"), F.lit("")) != PLACEHOLDER_PATIENT_ID))
    return live.withColumns({
        "event_date": event_date(F.col("clinical_effective_date"), F.col("date_recorded")),
        "clinical_date": F.to_date("clinical_effective_date"),
        "unit": norm_unit(F.col("result_unit_code")),
    })


def stage_observations(observation: DataFrame) -> DataFrame:
    """The staged event table: one live version per observation id."""
    return live_observations_full(observation).select(*STAGED_OBSERVATION_COLUMNS)


def live_patients(patient: DataFrame, drop_dummy: bool = True) -> DataFrame:
    """Latest loaded patient record per id, not deleted, optionally not dummy."""
    p = live_rows(patient)
    if drop_dummy:
        p = p.filter(~F.coalesce(F.col("is_dummy_patient"), F.lit(False)))
    return p


def distinct_links(patient_person: DataFrame) -> DataFrame:
    return patient_person.select("patient_id", "person_id").distinct()


def patient_records_by_person(patient: DataFrame, patient_person: DataFrame) -> DataFrame:
    """Live, non-dummy patient records with each person they link to."""
    return live_patients(patient).join(
        distinct_links(patient_person).withColumnRenamed("patient_id", "id"), "id")


def sk_to_person(patient: DataFrame, patient_person: DataFrame) -> DataFrame:
    """Distinct (sk_patient_id, person_id) pairs from live patient records.

    Hospital data carries only the cross-dataset pseudonym; this bridge maps it
    to people.  A pseudonym linked to two people maps to both.
    """
    p = live_patients(patient, drop_dummy=False).filter(F.col("sk_patient_id").isNotNull())
    return (p.select(F.col("id").alias("patient_id"), "sk_patient_id")
            .join(distinct_links(patient_person), "patient_id")
            .select("sk_patient_id", "person_id").distinct())


def live_medication_statements(statement: DataFrame) -> DataFrame:
    return live_rows(statement)


def stage_medication_orders(order: DataFrame, statement: DataFrame, drug_dictionary: DataFrame,
                            also: tuple[str, ...] = ()) -> DataFrame:
    """Live medication issues with course type and BNF code, and further order columns if asked for.

    ``authorisation_type`` is the linked live statement's code, trimmed and
    lower-cased; ``bnf_code`` comes from the drug dictionary (NULL for drugs
    it does not list, which are kept).
    """
    orders = live_rows(order.drop("dose")).filter(F.col("clinical_effective_date").isNotNull())
    stmts = live_medication_statements(statement).select(
        F.col("id").alias("medication_statement_id"),
        F.lower(F.trim("authorisation_type_code")).alias("authorisation_type"))
    dic = drug_dictionary.select(F.col("snomed_code").alias("mapped_concept_code"), "bnf_code")
    return (left_join_nullable_key(orders, stmts, "medication_statement_id")
            .join(dic, "mapped_concept_code", "left")
            .select("id", "person_id", F.to_date("clinical_effective_date").alias("order_date"),
                    "mapped_concept_code", "bnf_code", "authorisation_type",
                    "duration_days", "quantity_value", "estimated_cost", *also))


def live_appointments(appointment: DataFrame) -> DataFrame:
    return live_rows(appointment)


def live_episodes(episode: DataFrame) -> DataFrame:
    return live_rows(episode)


def distinct_spells(apc_spell: DataFrame) -> DataFrame:
    """Distinct inpatient spells (exact repeated rows collapse)."""
    return latest(apc_spell, ["visit_occurrence_id"], [F.col("lds_start_date_time").desc()])


def spells_by_person(apc_spell: DataFrame, patient: DataFrame,
                     patient_person: DataFrame) -> DataFrame:
    """Distinct spells with every person their pseudonym maps to."""
    return distinct_spells(apc_spell).join(sk_to_person(patient, patient_person), "sk_patient_id")


__all__ = [
    "is_live", "live_rows", "stage_observations", "live_observations_full", "live_patients",
    "patient_records_by_person", "sk_to_person", "stage_medication_orders",
    "live_appointments", "distinct_spells", "spells_by_person", "split_schema_failures",
]
