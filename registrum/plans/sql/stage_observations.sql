-- The staged event table: one live version per observation id with its event date.
with ranked as (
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
)
select id, person_id, patient_id, mapped_concept_code,
  case when clinical_effective_date is null then date '1900-01-01'
       when cast(clinical_effective_date as date) > cast(date_recorded as date)
         then cast(date_recorded as date)
       else cast(clinical_effective_date as date) end as event_date,
  cast(clinical_effective_date as date) as clinical_date, date_recorded, result_value,
  lower(trim(result_unit_code)) as unit, episodicity_concept_id, record_owner_organisation_code,
  lds_start_date_time
from ranked
where rn = 1 and coalesce(lds_is_deleted, false) = false
  and person_id is not null and coalesce(patient_id, '') <> '1'
