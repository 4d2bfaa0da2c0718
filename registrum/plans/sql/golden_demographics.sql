-- One demographic row per person from live, non-dummy records linked to them.
with ranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), live as (
  select * from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false and not is_dummy_patient
), recs as (
  select l.*, pp.person_id
  from live l join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = l.id
), agg as (
  select person_id,
    max_by(gender_code, case when gender_code in ('F', 'M') then (lds_start_date_time, id) end)
      filter (where gender_code in ('F', 'M')) as g,
    bool_or(gender_code = 'U') as has_u,
    max_by(birth_year, (lds_start_date_time, id))
      filter (where birth_year is not null and birth_month is not null) as by_both,
    max_by(birth_month, (lds_start_date_time, id))
      filter (where birth_year is not null and birth_month is not null) as bm_both,
    max_by(birth_year, (lds_start_date_time, id)) as by_latest,
    max_by(death_year, (lds_start_date_time, id))
      filter (where death_year is not null and death_month is not null) as dy,
    max_by(death_month, (lds_start_date_time, id))
      filter (where death_year is not null and death_month is not null) as dm
  from recs group by person_id
), base as (
  select person_id,
    coalesce(g, case when has_u then 'U' end) as gender,
    cast(coalesce(by_both, by_latest) as integer) as birth_year,
    cast(case when by_both is not null then bm_both end as integer) as birth_month,
    case when dm between 1 and 12 then make_date(dy, dm, 15) end as death_date
  from agg
)
select person_id, gender, birth_year, birth_month, death_date,
  cast(floor(((year(d) - birth_year) * 12 + (month(d) - coalesce(birth_month, 1))) / 12.0)
       as integer) as age,
  coalesce(death_date <= date '2026-03-31', false) as is_deceased
from (select *, case when death_date < date '2026-03-31' then death_date
                     else date '2026-03-31' end as d from base)
