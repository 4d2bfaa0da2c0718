-- Periods in which a person's practice, small area and ethnicity stayed the same, worked out day by day of change.
with pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), plive as (
  select * from pranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false and not is_dummy_patient
), recs as (
  select l.*, pp.person_id
  from plive l join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = l.id
), death as (
  select person_id,
    case when max_by(death_month, (lds_start_date_time, id)) between 1 and 12 then
      make_date(max_by(death_year, (lds_start_date_time, id)),
                max_by(death_month, (lds_start_date_time, id)), 15) end as death_date
  from recs where death_year is not null and death_month is not null group by person_id
), eranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from episode_of_care
), ep as (
  select id, person_id, organisation_code_publisher as practice_code,
    cast(episode_of_care_start_date as date) as start_date,
    case when cast(episode_of_care_end_date as date) >= cast(episode_of_care_start_date as date)
         then cast(episode_of_care_end_date as date) end as end_date
  from eranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and episode_type_source_code = 'Regular' and episode_of_care_start_date is not null
    and not (coalesce(episode_status_source_code, '') = 'Left' and episode_of_care_end_date is null)
), capped as (
  select e.id, e.person_id, e.practice_code, e.start_date,
    case when d.death_date is not null and (e.end_date is null or d.death_date < e.end_date)
         then d.death_date else e.end_date end as end_date
  from ep e left join death d using (person_id)
  where d.death_date is null or e.start_date <= d.death_date
)
, ranked as (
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
  select person_id, event_date, date_recorded, id, cluster_id <> 'ETH_NS' as stated,
    case when cluster_id = 'ETH_NS' then 'not_stated' else lower(substr(cluster_id, 5)) end as ethnicity
  from coded
  where cluster_id in ('ETH_WHITE', 'ETH_ASIAN', 'ETH_BLACK', 'ETH_MIXED', 'ETH_OTHER', 'ETH_NS')
)
, home as (
  select id, person_id, lsoa_code, cast(start_date as date) as start_date, cast(end_date as date) as end_date
  from patient_address
), days as (
  select person_id, start_date as d from capped union select person_id, end_date from capped
  union select person_id, start_date from home union select person_id, end_date from home
  union select person_id, event_date from ev
), gp as (
  select d.person_id, d.d, max_by(struct_pack(p := c.practice_code), (c.start_date, c.id)).p as practice_code
  from days d join capped c on c.person_id = d.person_id and c.start_date <= d.d and (c.end_date is null or d.d < c.end_date)
  where d.d <= date '2026-03-31' group by all
), area as (
  select d.person_id, d.d, max_by(struct_pack(p := h.lsoa_code), (h.start_date, h.id)).p as lsoa_code
  from days d join home h on h.person_id = d.person_id and h.start_date <= d.d and (h.end_date is null or d.d < h.end_date)
  group by all
), eth as (
  select d.person_id, d.d, max_by(e.ethnicity, (e.stated, e.event_date, e.date_recorded, e.id)) as ethnicity
  from days d join ev e on e.person_id = d.person_id and e.event_date <= d.d group by all
), states as (
  select d.person_id, d.d, g.d is not null as registered, g.practice_code, a.lsoa_code, e.ethnicity
  from days d left join gp g using (person_id, d) left join area a using (person_id, d) left join eth e using (person_id, d)
  where d.d <= date '2026-03-31'
), changes as (
  select * from states
  window w as (partition by person_id order by d)
  qualify lag(d) over w is null or (registered, practice_code, lsoa_code, ethnicity) is distinct from
    (lag(registered) over w, lag(practice_code) over w, lag(lsoa_code) over w, lag(ethnicity) over w)
), runs as (
  select *, lead(d) over (partition by person_id order by d) as end_date from changes
)
select person_id, d as start_date, end_date, practice_code, lsoa_code, ethnicity, end_date is null as is_current
from runs where registered
