-- Pairs of current regular registrations of one person at different practices.
with pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), recs as (
  select p.*, pp.person_id
  from pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.rn = 1 and coalesce(p.lds_is_deleted, false) = false and not p.is_dummy_patient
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
), regs as (
  select e.id, e.person_id, e.practice_code, e.start_date,
    case when d.death_date is not null and (e.end_date is null or d.death_date < e.end_date)
         then d.death_date else e.end_date end as end_date
  from ep e left join death d using (person_id)
  where d.death_date is null or e.start_date <= d.death_date
)
, cur as (
  select * from regs
  where start_date <= date '2026-03-31' and (end_date is null or end_date >= date '2026-03-31')
)
select a.person_id, a.id as id_a, b.id as id_b, a.practice_code as practice_a,
  b.practice_code as practice_b,
  cast(datediff('day', greatest(a.start_date, b.start_date), date '2026-03-31') as integer)
    as overlap_days,
  case when datediff('day', greatest(a.start_date, b.start_date), date '2026-03-31') > 90
       then 'high' else 'low' end as severity
from cur a join cur b on a.person_id = b.person_id and a.id < b.id
 and a.practice_code <> b.practice_code
