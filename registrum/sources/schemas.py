"""Declared schemas of the source tables.

Every source is read with its schema rather than inferred, so that a changed
upstream type fails loudly at the scan.  Columns a table promises to fill are
declared non-nullable; ``required_columns`` lists them for row validation.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampNTZType()
DT = T.DateType()


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


OBSERVATION = _schema(
    ("id", S, False), ("patient_id", S, True), ("person_id", L, True),
    ("clinical_effective_date", TS, True), ("date_recorded", TS, False),
    ("mapped_concept_code", S, False), ("mapped_concept_display", S, True),
    ("observation_source_concept_id", S, True), ("episodicity_concept_id", S, True),
    ("result_value", D, True), ("result_unit_code", S, True), ("age_at_event", I, True),
    ("record_owner_organisation_code", S, True), ("lds_is_deleted", B, True),
    ("lds_start_date_time", TS, False),
)

MEDICATION_STATEMENT = _schema(
    ("id", S, False), ("patient_id", S, False), ("person_id", L, False),
    ("mapped_concept_code", S, False), ("authorisation_type_code", S, True),
    ("clinical_effective_date", TS, False), ("cancellation_date", TS, True),
    ("lds_is_deleted", B, True), ("lds_start_date_time", TS, False),
)

MEDICATION_ORDER = _schema(
    ("id", S, False), ("patient_id", S, False), ("person_id", L, False),
    ("medication_statement_id", S, True), ("clinical_effective_date", TS, True),
    ("mapped_concept_code", S, False), ("dose", S, True), ("quantity_value", D, True),
    ("duration_days", I, True), ("estimated_cost", D, True),
    ("lds_is_deleted", B, True), ("lds_start_date_time", TS, False),
)

PATIENT = _schema(
    ("id", S, False), ("sk_patient_id", L, True), ("gender_code", S, True),
    ("birth_year", I, False), ("birth_month", I, True), ("death_year", I, True),
    ("death_month", I, True), ("is_dummy_patient", B, False),
    ("registered_practice_code", S, False), ("lds_is_deleted", B, True),
    ("lds_start_date_time", TS, False),
)

PATIENT_PERSON = _schema(("patient_id", S, False), ("person_id", L, False))

EPISODE_OF_CARE = _schema(
    ("id", S, False), ("patient_id", S, False), ("person_id", L, False),
    ("organisation_code_publisher", S, False), ("episode_type_source_code", S, False),
    ("episode_status_source_code", S, True), ("episode_of_care_start_date", TS, True),
    ("episode_of_care_end_date", TS, True), ("lds_is_deleted", B, True),
    ("lds_start_date_time", TS, False),
)

PATIENT_ADDRESS = _schema(
    ("id", S, False), ("person_id", L, False), ("postcode_hash", T.BinaryType(), True),
    ("lsoa_code", S, True), ("start_date", TS, True), ("end_date", TS, True),
    ("lds_start_date_time", TS, False),
)

APPOINTMENT = _schema(
    ("id", S, False), ("person_id", L, True), ("patient_id", S, False),
    ("organisation_code", S, False), ("start_date", TS, False),
    ("date_time_booked", TS, True), ("planned_duration", I, True),
    ("actual_duration", I, True), ("appointment_status_code", S, False),
    ("contact_mode_source_code", S, True), ("national_slot_category_name", S, False),
    ("practitioner_role_group", S, True), ("practitioner_in_role_id", S, False),
    ("schedule_id", S, False), ("lds_is_deleted", B, True),
    ("lds_start_date_time", TS, False),
)

APC_SPELL = _schema(
    ("visit_occurrence_id", S, False), ("sk_patient_id", L, True), ("provider_code", S, False),
    ("start_date", DT, False), ("end_date", DT, True), ("spell_admission_method", S, True),
    ("treatment_function_code", S, False), ("primary_diagnosis", S, True),
    ("secondary_diagnoses", T.ArrayType(S), False), ("procedure_codes", T.ArrayType(S), False),
    ("cost", T.DecimalType(18, 2), False), ("lds_start_date_time", TS, False),
)

WAITING_LIST = _schema(
    ("pathway_id", S, False), ("sk_patient_id", L, True), ("provider_code", S, False),
    ("treatment_function_code", S, False), ("referral_request_received_date", DT, True),
    ("week_ending_date", DT, False), ("submission_id", L, False),
    ("lds_start_date_time", TS, False),
)

CODESET = _schema(
    ("cluster_id", S, False), ("cluster_description", S, False), ("code", S, False),
    ("code_description", S, False), ("source", S, False),
)

DRUG_DICTIONARY = _schema(("snomed_code", S, False), ("bnf_code", S, False), ("bnf_name", S, False))

COHORT_RULE = _schema(
    ("rule_id", S, False), ("campaign_id", S, False), ("cohort", S, False), ("option_no", I, False),
    ("cluster_id", S, True), ("undone_by", S, True), ("from_date", DT, True), ("to_date", DT, False),
    ("min_dates", I, False), ("max_dates", I, True), ("latest_n", I, True), ("min_value", D, True),
    ("max_value", D, True), ("min_age_months", I, False), ("max_age_months", I, True),
)

HOSPITAL_ATTENDANCE = _schema(
    ("attendance_id", S, False), ("setting", S, False), ("sk_patient_id", L, True), ("provider_code", S, False),
    ("attendance_date", DT, False), ("lds_start_date_time", TS, False), ("arrival_time", TS, True),
    ("departure_time", TS, True), ("department_type", S, True), ("treatment_function_code", S, True),
    ("attendance_code", S, True), ("is_first", T.BooleanType(), True),
)

SOURCES: dict[str, T.StructType] = {
    "observation": OBSERVATION,
    "observation_programme": OBSERVATION,
    "medication_statement": MEDICATION_STATEMENT,
    "medication_order": MEDICATION_ORDER,
    "patient": PATIENT,
    "patient_person": PATIENT_PERSON,
    "episode_of_care": EPISODE_OF_CARE,
    "patient_address": PATIENT_ADDRESS,
    "appointment": APPOINTMENT,
    "apc_spell": APC_SPELL,
    "waiting_list": WAITING_LIST,
    "codeset": CODESET,
    "codeset_programme": CODESET,
    "drug_dictionary": DRUG_DICTIONARY,
    "cohort_rule": COHORT_RULE,
    "hospital_attendance": HOSPITAL_ATTENDANCE,
}


def required_columns(schema: T.StructType) -> list[str]:
    """Columns the source promises never to leave NULL."""
    return [f.name for f in schema.fields if not f.nullable]


def reading_schema(schema: T.StructType) -> T.StructType:
    """The schema handed to the reader: same types, all nullable.

    Parquet readers do not enforce nullability, so the NOT NULL promises are
    checked row by row (see ``registrum.sources.staging.split_schema_failures``).
    """
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
