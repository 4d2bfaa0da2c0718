-- Rows read and kept by the live-row rule for four staged tables, logged as run 1.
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
), pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from patient
), aranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from appointment
)
select 1 as run_id, 'observation' as table_name, (select count(*) from observation) as rows_read,
  (select count(*) from oranked where rn = 1 and coalesce(lds_is_deleted, false) = false
     and person_id is not null and coalesce(patient_id, '') <> '1') as rows_written
union all
select 1, 'medication_order', (select count(*) from medication_order),
  (select count(*) from mranked where rn = 1 and coalesce(lds_is_deleted, false) = false)
union all
select 1, 'patient', (select count(*) from patient),
  (select count(*) from pranked where rn = 1 and coalesce(lds_is_deleted, false) = false)
union all
select 1, 'appointment', (select count(*) from appointment),
  (select count(*) from aranked where rn = 1 and coalesce(lds_is_deleted, false) = false)
