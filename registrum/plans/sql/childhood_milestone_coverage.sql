-- Share of children with complete vaccine courses by milestone birthday.
with prog_ranked as (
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
  from observation_programme
), prog as (
  select *,
    case when clinical_effective_date is null then date '1900-01-01'
         when cast(clinical_effective_date as date) > cast(date_recorded as date)
           then cast(date_recorded as date)
         else cast(clinical_effective_date as date) end as event_date,
    coalesce(clinical_effective_date, timestamp '1900-01-01 00:00:00') as ts
  from prog_ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), coded as (
  select l.person_id, l.id, l.event_date, l.ts, l.clinical_effective_date, l.result_value, c.cluster_id
  from prog l join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset_programme) c
    on l.mapped_concept_code = c.code
), patient_ranked as (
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
), listed as (
  select person_id, max_by(practice_code, (start_date, id)) as practice_code
  from registrations where start_date <= date '2026-03-31' and (end_date is null or end_date >= date '2026-03-31')
  group by 1
), kids as (
  select person_id, practice_code, age as milestone, make_date(birth_year, coalesce(birth_month, 1), 1) as born
  from people join listed using (person_id) where age in (1, 2, 5, 11, 16) and not is_deceased
), needs(milestone, course, doses) as (
  values (1, '6IN1', 3), (1, 'ROTA', 2), (1, 'MENB', 2), (1, 'PCV', 1),
    (2, '6IN1', 3), (2, 'HIBMENC', 1), (2, 'MMR', 1), (2, 'MENB', 3), (2, 'PCV', 2),
    (5, '6IN1', 3), (5, '4IN1', 1), (5, 'HIBMENC', 1), (5, 'MMR', 2),
    (11, '6IN1', 3), (11, '4IN1', 1), (11, 'HIBMENC', 1), (11, 'MMR', 2),
    (16, '6IN1', 3), (16, '4IN1', 1), (16, '3IN1', 1), (16, 'MMR', 2), (16, 'HPV', 1), (16, 'MENACWY', 1)
), had as (
  select k.person_id, k.practice_code, k.milestone, n.course, n.doses, count(distinct c.event_date) as had
  from kids k join needs n using (milestone)
  left join coded c on c.person_id = k.person_id and c.cluster_id = n.course || '_GIVEN'
    and c.clinical_effective_date is not null and c.event_date <= k.born + to_years(k.milestone)
    and (n.course <> 'MMR' or c.event_date >= k.born + to_years(1))
  group by all
), rows as (
  select practice_code, milestone, course, had >= doses as done from had
  union all
  select practice_code, milestone, 'all', bool_and(had >= doses) from had group by practice_code, milestone, person_id
)
select practice_code, milestone, course, count(*) as children, count(*) filter (where done) as completed,
  count(*) filter (where done) / count(*) as coverage
from rows group by all
