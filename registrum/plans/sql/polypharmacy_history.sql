-- Intervals of a constant count of concurrently supplied distinct drugs per person.
with oranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_order
), supply as (
  select person_id, mapped_concept_code as drug, cast(clinical_effective_date as date) as s,
    cast(cast(clinical_effective_date as date) + coalesce(duration_days, 28) as date) as e
  from oranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false and clinical_effective_date is not null
), flagged as (
  select *, case when max(e) over (partition by person_id, drug order by s, e
                                   rows between unbounded preceding and 1 preceding) is null
                   or s > max(e) over (partition by person_id, drug order by s, e
                                       rows between unbounded preceding and 1 preceding) + 1
              then 1 else 0 end as new_run
  from supply
), grouped as (
  select *, sum(new_run) over (partition by person_id, drug order by s, e
                               rows between unbounded preceding and current row) as grp
  from flagged
), merged as (
  select person_id, drug, min(s) as s, max(e) as e from grouped group by person_id, drug, grp
), deltas as (
  select person_id, d, sum(delta) as delta from (
    select person_id, s as d, 1 as delta from merged
    union all
    select person_id, cast(e + 1 as date), -1 from merged)
  group by person_id, d
), swept as (
  select person_id, d as start_date,
    cast(sum(delta) over (partition by person_id order by d
                          rows between unbounded preceding and current row) as integer) as n,
    cast(lead(d) over (partition by person_id order by d) - 1 as date) as end_date
  from deltas
), changes as (
  select *, case when lag(n) over (partition by person_id order by start_date) = n then 0 else 1 end
    as chg
  from swept
), runs as (
  select *, sum(chg) over (partition by person_id order by start_date
                           rows between unbounded preceding and current row) as run
  from changes
), pieces as (
  select person_id, run, min(start_date) as start_date, max(end_date) as end_date,
    any_value(n) as drug_count
  from runs group by person_id, run
)
select person_id, start_date, end_date, drug_count, drug_count >= 5 as is_5_plus,
  drug_count >= 10 as is_10_plus
from pieces
where datediff('day', start_date, end_date) + 1 >= 3 and drug_count > 0
