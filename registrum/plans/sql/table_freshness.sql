-- Row counts, latest load time and freshness per source table at 2026-08-01.
with t as (
  select 'observation' as table_name, count(*) as rows, max(lds_start_date_time) as latest_load,
    count(person_id) / count(*) as non_null_share from observation
  union all
  select 'medication_order', count(*), max(lds_start_date_time), count(person_id) / count(*)
  from medication_order
  union all
  select 'appointment', count(*), max(lds_start_date_time), count(person_id) / count(*)
  from appointment
  union all
  select 'patient', count(*), max(lds_start_date_time), cast(null as double) from patient
  union all
  select 'episode_of_care', count(*), max(lds_start_date_time), count(person_id) / count(*)
  from episode_of_care
)
select *, coalesce(latest_load >= timestamp '2026-07-30 00:00:00' and rows between 1 and 10000000000,
                   false) as fresh
from t
