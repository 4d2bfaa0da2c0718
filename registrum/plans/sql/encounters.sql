-- Every GP appointment that took place and every inpatient spell, in one encounter shape.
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
, pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), sk_person as (
  select distinct p.sk_patient_id, pp.person_id
  from pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.rn = 1 and coalesce(p.lds_is_deleted, false) = false and p.sk_patient_id is not null
), spells as (
  select distinct s.visit_occurrence_id, s.sk_patient_id, s.start_date, s.end_date,
    s.spell_admission_method, cast(s.cost as double) as cost, s.provider_code
  from apc_spell s
), person_spells as (
  select sp.*, k.person_id from spells sp join sk_person k using (sk_patient_id)
)
, ip as (
  select *, case when end_date is null or end_date < start_date then start_date else end_date end as e,
    coalesce(starts_with(spell_admission_method, '2'), false) as emerg
  from person_spells
)
select person_id, 'gp' as setting, id as encounter_id, organisation_code as provider_code,
  cast(start_date as date) as start_date, cast(start_date as date) as end_date,
  'gp_' || mode as point_of_delivery, cast(duration as bigint) as duration,
  'minutes' as duration_unit, false as is_emergency
from appts where outcome = 'attended' and person_id is not null
union all
select person_id, 'inpatient', visit_occurrence_id, provider_code, start_date, e,
  case when emerg then 'non_elective' when e = start_date then 'day_case' else 'elective' end,
  cast(datediff('day', start_date, e) as bigint), 'days', emerg
from ip
union all
select k.person_id, a.setting, attendance_id, provider_code, attendance_date,
  greatest(attendance_date, coalesce(cast(departure_time as date), attendance_date)),
  case when setting = 'emergency' then 'emergency_department' when is_first then 'outpatient_first'
       else 'outpatient_follow_up' end,
  case when departure_time >= arrival_time then cast(floor(epoch(departure_time - arrival_time) / 60) as bigint) end,
  'minutes', setting = 'emergency'
from (select distinct * from hospital_attendance) a join sk_person k using (sk_patient_id)
where setting = 'emergency' or attendance_code in ('5', '6')
