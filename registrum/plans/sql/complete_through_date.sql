-- The latest past day on which enough practices have data, the safe reporting cut-off.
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
         else cast(clinical_effective_date as date) end as event_date
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
)
, days as (
  select distinct upper(trim(record_owner_organisation_code)) as practice_code,
    cast(date_recorded as date) as day
  from live where record_owner_organisation_code is not null
), need as (
  select case when count(distinct practice_code) < 150
              then cast(ceil(count(distinct practice_code) * 0.4) as bigint) else 150 end as n
  from days
), per_day as (
  select day, count(distinct practice_code) as practices from days
  where day < date '2026-08-01' group by day
)
select day as complete_through, practices from per_day, need
where practices >= need.n
order by day desc limit 1
