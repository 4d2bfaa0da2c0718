-- Rows lost between raw and staged layers per table, and hospital pseudonyms known to GP records.
with oranked as (
  -- copies tied on load time are ordered by their values, a value before NULL
  select *, row_number() over (partition by id
                               order by lds_start_date_time desc, patient_id desc nulls last, person_id desc nulls last,
                               clinical_effective_date desc nulls last, date_recorded desc nulls last,
                               mapped_concept_code desc nulls last,
                               observation_source_concept_id desc nulls last,
                               episodicity_concept_id desc nulls last, result_value desc nulls last,
                               result_unit_code desc nulls last, age_at_event desc nulls last,
                               record_owner_organisation_code desc nulls last,
                               lds_is_deleted desc nulls last) as rn
  from observation
), mranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_order
), aranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from appointment
), pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from patient
), counts as (
  select 'observation' as table_name, (select count(*) from observation) as raw_rows,
    (select count(*) from oranked where rn = 1 and coalesce(lds_is_deleted, false) = false
       and person_id is not null and coalesce(patient_id, '') <> '1') as staged_rows
  union all
  select 'medication_order', (select count(*) from medication_order),
    (select count(*) from mranked where rn = 1 and coalesce(lds_is_deleted, false) = false)
  union all
  select 'appointment', (select count(*) from appointment),
    (select count(*) from aranked where rn = 1 and coalesce(lds_is_deleted, false) = false)
  union all
  select 'apc_spell_persons',
    (select count(distinct sk_patient_id) from apc_spell),
    (select count(distinct s.sk_patient_id) from apc_spell s
     where s.sk_patient_id in (select sk_patient_id from pranked
                               where rn = 1 and coalesce(lds_is_deleted, false) = false))
)
select table_name, raw_rows, staged_rows, raw_rows - staged_rows as lost from counts
