-- Death date per person from GP records (mid-month estimate) and whether the records agree.
with pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), recs as (
  select p.*, pp.person_id
  from pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.rn = 1 and coalesce(p.lds_is_deleted, false) = false and not p.is_dummy_patient
    and p.death_year is not null and p.death_month is not null
), agg as (
  select person_id, max_by(death_year, (lds_start_date_time, id)) as y,
    max_by(death_month, (lds_start_date_time, id)) as m,
    count(distinct (death_year, death_month)) as n
  from recs group by person_id
)
select person_id,
  case when m between 1 and 12 then
    cast(make_date(y, m, 1) + cast(floor(day(last_day(make_date(y, m, 1))) / 2) as integer) as date)
  end as death_date,
  n = 1 as records_agree
from agg
