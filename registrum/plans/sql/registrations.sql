-- Clean regular registrations per person with sequence, latest flag and neighbours.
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
select id, person_id, practice_code, start_date, end_date,
  cast(row_number() over w as integer) as seq,
  row_number() over w = count(*) over (partition by person_id) as is_latest,
  lag(practice_code) over w as prev_practice,
  lead(practice_code) over w as next_practice
from capped
window w as (partition by person_id order by start_date, id)
