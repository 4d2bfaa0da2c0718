-- Open elective pathways counted by person, by provider and by specialty.
with pathways as (
  with snapped as (
    select *, cast(week_ending_date - cast(dayofweek(week_ending_date) as integer) as date) as week_ending
    from waiting_list
  ), latest as (
    select * from (
      select *, row_number() over (partition by pathway_id, week_ending
                                   order by submission_id desc) as rn
      from snapped) where rn = 1
  ), cur as (
    select * from latest where week_ending = (select max(week_ending) from latest)
  )
  select pathway_id, sk_patient_id, provider_code, treatment_function_code, week_ending,
    cast(week_ending - referral_request_received_date as integer) as days_waited,
    coalesce(count(distinct provider_code) over (partition by sk_patient_id, treatment_function_code) > 1
             and sk_patient_id is not null, false) as multi_provider
  from cur
)
select 'person' as level, cast(sk_patient_id as varchar) as id,
  count(*) as open_pathways, count(distinct sk_patient_id) as people,
  count(distinct provider_code) as providers, count(distinct treatment_function_code) as specialties,
  max(days_waited) as longest_wait_days, avg(days_waited) as mean_wait_days, bool_or(multi_provider) as multi_provider
from pathways where sk_patient_id is not null group by sk_patient_id
union all
select 'provider', provider_code,
  count(*) as open_pathways, count(distinct sk_patient_id) as people,
  count(distinct provider_code) as providers, count(distinct treatment_function_code) as specialties,
  max(days_waited) as longest_wait_days, avg(days_waited) as mean_wait_days, bool_or(multi_provider) as multi_provider
from pathways group by provider_code
union all
select 'specialty', treatment_function_code,
  count(*) as open_pathways, count(distinct sk_patient_id) as people,
  count(distinct provider_code) as providers, count(distinct treatment_function_code) as specialties,
  max(days_waited) as longest_wait_days, avg(days_waited) as mean_wait_days, bool_or(multi_provider) as multi_provider
from pathways group by treatment_function_code
