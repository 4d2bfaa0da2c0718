-- Appointment measures by practice, year and mode from the cleaned appointments.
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
select organisation_code, cast(year(start_date) as integer) as year, mode,
  count(*) as total_appointments, count(*) filter (where outcome = 'attended') as attended,
  count(*) filter (where outcome = 'dna') as dna, cast(sum(duration) as bigint) as total_minutes,
  (count(*) filter (where outcome = 'dna'))
    / (count(*) filter (where outcome in ('attended', 'dna'))) as dna_rate
from appts group by organisation_code, year(start_date), mode
