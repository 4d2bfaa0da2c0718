-- Monthly hospital activity by the practice of the day, with a rate per 1,000 registered people.
with patient_ranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), records as (
  select p.*, pp.person_id
  from patient_ranked p join (select distinct patient_id, person_id from patient_person) pp on pp.patient_id = p.id
  where p.rn = 1 and coalesce(p.lds_is_deleted, false) = false and not p.is_dummy_patient
), merged as (
  select person_id,
    coalesce(max_by(gender_code, (lds_start_date_time, id)) filter (where gender_code in ('F', 'M')),
             case when bool_or(gender_code = 'U') then 'U' end) as gender,
    coalesce(max_by(birth_year, (lds_start_date_time, id))
               filter (where birth_year is not null and birth_month is not null),
             max_by(birth_year, (lds_start_date_time, id))) as birth_year,
    max_by(birth_month, (lds_start_date_time, id))
      filter (where birth_year is not null and birth_month is not null) as birth_month,
    max_by(death_year, (lds_start_date_time, id))
      filter (where death_year is not null and death_month is not null) as dy,
    max_by(death_month, (lds_start_date_time, id))
      filter (where death_year is not null and death_month is not null) as dm
  from records group by person_id
), dated as (
  select *, case when dm between 1 and 12 then make_date(dy, dm, 15) end as death_date from merged
), people as (
  select person_id, gender, birth_year, birth_month, death_date,
    coalesce(death_date <= date '2026-03-31', false) as is_deceased,
    cast(floor(((year(upto) - birth_year) * 12 + month(upto) - coalesce(birth_month, 1)) / 12.0) as integer) as age
  from (select *, case when death_date < date '2026-03-31' then death_date else date '2026-03-31' end as upto from dated)
), episode_ranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from episode_of_care
), episodes as (
  select id, person_id, organisation_code_publisher as practice_code,
    cast(episode_of_care_start_date as date) as start_date,
    case when cast(episode_of_care_end_date as date) >= cast(episode_of_care_start_date as date)
         then cast(episode_of_care_end_date as date) end as end_date
  from episode_ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and episode_type_source_code = 'Regular' and episode_of_care_start_date is not null
    and not (coalesce(episode_status_source_code, '') = 'Left' and episode_of_care_end_date is null)
), registrations as (
  select e.id, e.person_id, e.practice_code, e.start_date,
    case when d.death_date is not null and (e.end_date is null or d.death_date < e.end_date)
         then d.death_date else e.end_date end as end_date
  from episodes e left join people d using (person_id)
  where d.death_date is null or e.start_date <= d.death_date
), sk_person as (
  select distinct p.sk_patient_id, pp.person_id
  from (select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient) p
  join (select distinct patient_id, person_id from patient_person) pp on pp.patient_id = p.id
  where p.rn = 1 and coalesce(p.lds_is_deleted, false) = false and p.sk_patient_id is not null
), contacts as (
  select distinct visit_occurrence_id as activity_id, 'inpatient' as setting, sk_patient_id, start_date as d
  from apc_spell
  union all
  select distinct attendance_id, setting, sk_patient_id, attendance_date from hospital_attendance
  where setting = 'emergency' or (setting = 'outpatient' and attendance_code in ('5', '6'))
), linked as (
  select c.*, k.person_id from contacts c left join sk_person k using (sk_patient_id)
), valid as (
  select l.activity_id, l.setting, l.person_id, l.d, r.practice_code,
    row_number() over (partition by l.setting, l.activity_id, l.person_id order by r.start_date desc, r.id desc) as rn
  from linked l left join registrations r
    on r.person_id = l.person_id and r.start_date <= l.d and (r.end_date is null or l.d < r.end_date)
), monthly as (
  select coalesce(practice_code, 'none') as practice_code, cast(date_trunc('month', d) as date) as month_start, setting,
    count(distinct activity_id) as activities, count(distinct person_id) as people
  from valid where rn = 1 group by all
), sized as (
  select m.practice_code, m.month_start, m.setting, count(distinct r.person_id) as n
  from monthly m left join registrations r
    on r.practice_code = m.practice_code and r.start_date <= last_day(m.month_start)
       and (r.end_date is null or last_day(m.month_start) < r.end_date)
  group by all
)
select m.practice_code, m.month_start, m.setting, m.activities, m.people,
  case when m.practice_code <> 'none' then s.n end as registered,
  case when m.practice_code <> 'none' and s.n > 0 then 1000.0 * m.activities / s.n end as rate
from monthly m join sized s using (practice_code, month_start, setting)
