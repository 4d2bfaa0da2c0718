-- Latest valid eGFR and ACR per person with kidney stages.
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
), live as (
  select *,
    case when clinical_effective_date is null then date '1900-01-01'
         when cast(clinical_effective_date as date) > cast(date_recorded as date)
           then cast(date_recorded as date)
         else cast(clinical_effective_date as date) end as event_date,
    lower(trim(result_unit_code)) as unit
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), coded as (
  select l.*, c.cluster_id from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
)
, e as (
  select person_id, result_value as egfr, event_date as egfr_date from (
    select *, row_number() over (partition by person_id order by event_date desc, id desc) as pick
    from coded where cluster_id = 'EGFR' and result_value between 1 and 200) where pick = 1
), a as (
  select person_id, result_value as acr, event_date as acr_date from (
    select *, row_number() over (partition by person_id order by event_date desc, id desc) as pick
    from coded where cluster_id = 'ACR' and result_value > 0) where pick = 1
)
select person_id, egfr, egfr_date,
  case when egfr is null then null when egfr >= 90 then 'G1' when egfr >= 60 then 'G2'
       when egfr >= 45 then 'G3a' when egfr >= 30 then 'G3b' when egfr >= 15 then 'G4' else 'G5' end
    as egfr_stage,
  acr, acr_date,
  case when acr is null then null when acr < 3 then 'A1' when acr < 30 then 'A2' else 'A3' end as acr_stage
from e full join a using (person_id)
