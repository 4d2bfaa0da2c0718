-- Type-2 history of patient records: one version per change of tracked fields across daily runs.
with runs as (
  select *, cast(lds_start_date_time as date) as run_date from patient
), per_run as (
  select * from (
    select *, row_number() over (
      partition by id, run_date
      order by lds_start_date_time desc, gender_code desc nulls last, birth_year desc nulls last,
               birth_month desc nulls last, death_year desc nulls last, death_month desc nulls last,
               lds_is_deleted desc nulls last) as rn
    from runs) where rn = 1
), flagged as (
  select *, lag(run_date) over w as prev_run,
    (gender_code is distinct from lag(gender_code) over w)
    or (birth_year is distinct from lag(birth_year) over w)
    or (birth_month is distinct from lag(birth_month) over w)
    or (death_year is distinct from lag(death_year) over w)
    or (death_month is distinct from lag(death_month) over w)
    or (lds_is_deleted is distinct from lag(lds_is_deleted) over w) as changed
  from per_run window w as (partition by id order by run_date)
), opened as (
  select * from flagged where prev_run is null or changed
)
select id, run_date as valid_from, lead(run_date) over (partition by id order by run_date) as valid_to,
  gender_code, birth_year, birth_month, death_year, death_month, lds_is_deleted
from opened
