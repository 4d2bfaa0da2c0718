-- Spell cost and bed days spread over the months each spell spans; spells counted in their first month.
with spells as (
  select distinct visit_occurrence_id, sk_patient_id, start_date,
    case when end_date is null or end_date < start_date then start_date else end_date end as end_date,
    cast(cost as double) as cost
  from apc_spell where sk_patient_id is not null
), months as (
  select s.*, cast(m as date) as month_start
  from spells s,
       unnest(generate_series(date_trunc('month', s.start_date), date_trunc('month', s.end_date),
                              interval 1 month)) as t(m)
), parts as (
  select *,
    datediff('day', greatest(start_date, month_start),
             least(end_date, cast(last_day(month_start) as date))) + 1 as days,
    datediff('day', start_date, end_date) + 1 as total
  from months
)
select sk_patient_id, month_start, sum((days / total) * cost) as cost, sum(days) as bed_days,
  count(*) filter (where month_start = date_trunc('month', start_date)) as spells
from parts group by sk_patient_id, month_start
