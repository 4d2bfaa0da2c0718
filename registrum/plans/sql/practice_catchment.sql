-- Person-days of each practice and small area per financial year, counted day by day.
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
), homes as (
  select person_id, lsoa_code, cast(start_date as date) as start_date, cast(end_date as date) as end_date
  from patient_address where start_date is not null and lsoa_code is not null
), days as (
  select distinct r.person_id, r.practice_code, h.lsoa_code, cast(d.d as date) as d
  from registrations r join homes h using (person_id),
    unnest(generate_series(greatest(r.start_date, h.start_date, date '2021-04-01'),
                           least(coalesce(r.end_date, date '2026-04-01'), coalesce(h.end_date, date '2026-04-01'),
                                 date '2026-04-01') - 1, interval 1 day)) as d(d)
), yearly as (
  select practice_code, lsoa_code, cast(year(d) - case when month(d) < 4 then 1 else 0 end as integer) as fiscal_year,
    count(distinct person_id) as people, count(*) as person_days
  from days group by all
)
select *, person_days / sum(person_days) over (partition by practice_code, fiscal_year) as share from yearly
