-- Latest smoking status per person at 2026-03-31, correcting never-smoked after earlier smoking.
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
, ev as (
  select person_id, event_date,
    case cluster_id when 'SMOK_CURR' then 'current' when 'SMOK_EX' then 'ex' else 'never' end as status,
    case cluster_id when 'SMOK_CURR' then 3 when 'SMOK_EX' then 2 else 1 end as rk
  from coded
  where cluster_id in ('SMOK_CURR', 'SMOK_EX', 'SMOK_NEVER') and event_date <= date '2026-03-31'
), agg as (
  select person_id, arg_max(status, (event_date, rk)) as status, max(event_date) as status_date,
    bool_or(status <> 'never') as ever_smoked
  from ev group by person_id
)
select person_id, case when status = 'never' and ever_smoked then 'ex' else status end as status,
  status_date
from agg
