-- Low eGFR or raised ACR confirmed by the next abnormal reading 90 to 730 days later.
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
), coded as (
  select l.*, c.cluster_id from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
)
, abnormal as (
  select person_id, lower(cluster_id) as measure, event_date, id from coded
  where (cluster_id = 'EGFR' and result_value < 60) or (cluster_id = 'ACR' and result_value >= 3)
), gaps as (
  select *, datediff('day', lag(event_date) over (partition by person_id, measure
                                                   order by event_date, id), event_date) as gap
  from abnormal
)
select person_id, measure, min(event_date) as confirm_date from gaps
where gap between 90 and 730 group by person_id, measure
