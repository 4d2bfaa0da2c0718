-- People linked to a record whose latest consent event is not a dissent.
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
, consent as (
  select l.person_id, l.event_date, l.date_recorded, c.cluster_id = 'OPT_DISSENT' as dissent
  from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
  where c.cluster_id in ('OPT_DISSENT', 'OPT_WITHDRAW')
), opted_out as (
  select person_id from (
    select *, row_number() over (partition by person_id
                                 order by event_date desc, date_recorded desc, dissent desc) as pick
    from consent) where pick = 1 and dissent
)
select distinct person_id from patient_person
where person_id not in (select person_id from opted_out)
