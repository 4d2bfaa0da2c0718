-- Distinct record-to-person links of valid live records, with split and shared flags.
with ranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), valid as (
  select id, sk_patient_id from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false and sk_patient_id is not null
    and birth_year is not null and is_dummy_patient = false
), links as (
  select distinct pp.patient_id, pp.person_id, v.sk_patient_id
  from patient_person pp join valid v on v.id = pp.patient_id
)
select patient_id, person_id, sk_patient_id,
  count(distinct patient_id) over (partition by person_id) as records_per_person,
  count(distinct person_id) over (partition by patient_id) > 1 as is_shared_record
from links
