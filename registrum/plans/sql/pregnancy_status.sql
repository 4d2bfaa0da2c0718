-- Women currently pregnant: a pregnancy code in the last nine months later than any delivery.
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
    coalesce(clinical_effective_date, timestamp '1900-01-01 00:00:00') as ts
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), coded as (
  select l.*, c.cluster_id from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
), pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as prn from patient
), recs as (
  select p.*, pp.person_id
  from pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.prn = 1 and coalesce(p.lds_is_deleted, false) = false and not p.is_dummy_patient
), demo as (
  select person_id,
    coalesce(max_by(birth_year, (lds_start_date_time, id))
               filter (where birth_year is not null and birth_month is not null),
             max_by(birth_year, (lds_start_date_time, id))) as birth_year,
    coalesce(max_by(gender_code, (lds_start_date_time, id)) filter (where gender_code in ('F', 'M')),
             case when bool_or(gender_code = 'U') then 'U' end) as gender
  from recs group by person_id
)
, agg as (
  select person_id,
    max(event_date) filter (where cluster_id = 'PREG' and event_date >= date '2025-06-30')
      as latest_pregnancy_date,
    max(event_date) filter (where cluster_id = 'DELIV') as deliv
  from coded where cluster_id in ('PREG', 'DELIV') and event_date <= date '2026-03-31'
  group by person_id
)
select a.person_id, a.latest_pregnancy_date
from agg a left join demo d using (person_id)
where a.latest_pregnancy_date is not null
  and (a.deliv is null or a.latest_pregnancy_date > a.deliv)
  and coalesce(d.gender, '') <> 'M'
