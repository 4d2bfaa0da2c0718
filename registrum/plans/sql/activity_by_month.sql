-- Encounters, cost and minutes per person, month and care setting (GP and inpatient).
with ranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from appointment
), clean as (
  select id, person_id, organisation_code, start_date,
    case lower(trim(contact_mode_source_code))
      when 'face to face' then 'face_to_face' when 'telephone' then 'telephone'
      when 'video conference' then 'remote' when 'online' then 'remote'
      when 'home visit' then 'home' else 'unknown' end as mode,
    case when lower(trim(appointment_status_code)) in ('finished', 'arrived') then 'attended'
         when lower(trim(appointment_status_code)) = 'did not attend' then 'dna'
         when starts_with(lower(trim(appointment_status_code)), 'cancelled') then 'cancelled'
         else 'booked' end as outcome,
    planned_duration as planned, actual_duration as actual,
    cast(datediff('day', cast(date_time_booked as date), cast(start_date as date)) as integer)
      as lead_days,
    practitioner_role_group as role
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and coalesce(practitioner_role_group, '') <> 'Administrative'
), appts as (
  select id, person_id, organisation_code, start_date, mode, outcome,
    cast(case when outcome <> 'attended' then null
         else least(case when actual > 0 and actual < planned then actual
                         when planned > 0 then planned
                         when actual > 0 then actual else 10 end, 60) end as integer) as duration,
    lead_days, role
  from clean
)
, spells as (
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
, ip_months as (
select sk_patient_id, month_start, sum((days / total) * cost) as cost, sum(days) as bed_days,
  count(*) filter (where month_start = date_trunc('month', start_date)) as spells
from parts group by sk_patient_id, month_start
), pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as prn from patient
), sk_person as (
  select distinct p.sk_patient_id, pp.person_id
  from pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.prn = 1 and coalesce(p.lds_is_deleted, false) = false and p.sk_patient_id is not null
), gp as (
  select person_id, cast(date_trunc('month', start_date) as date) as month_start, 'gp' as setting,
    count(*) as encounters, 0.0 as cost, cast(sum(duration) as bigint) as minutes
  from appts where outcome = 'attended' and person_id is not null
  group by person_id, date_trunc('month', start_date)
), ip as (
  select k.person_id, i.month_start, 'inpatient' as setting, cast(sum(i.spells) as bigint) as encounters,
    sum(i.cost) as cost, cast(null as bigint) as minutes
  from ip_months i join sk_person k using (sk_patient_id)
  group by k.person_id, i.month_start
)
select * from (select * from gp union all select * from ip) where encounters > 0 or cost > 0
