-- Zero-filled 18-month arrays of GP appointments and admissions per person with activity.
with pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), sk_person as (
  select distinct p.sk_patient_id, pp.person_id
  from pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.rn = 1 and coalesce(p.lds_is_deleted, false) = false and p.sk_patient_id is not null
), spells as (
  select distinct s.visit_occurrence_id, s.sk_patient_id, s.start_date, s.end_date,
    s.spell_admission_method, cast(s.cost as double) as cost
  from apc_spell s
), person_spells as (
  select sp.*, k.person_id from spells sp join sk_person k using (sk_patient_id)
), aranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from appointment
), finished as (
  select id, person_id, cast(start_date as date) as d from aranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and appointment_status_code = 'Finished' and person_id is not null
)
, ev as (
  select person_id, cast(date_trunc('month', d) as date) as m, 1 as g, 0 as a from finished
  union all
  select person_id, cast(date_trunc('month', start_date) as date), 0, 1 from person_spells
), per as (
  select person_id, m, sum(g) as g, sum(a) as a from ev
  where m between date '2024-09-01' and date '2026-02-01' group by person_id, m
), per_person as (
  select person_id, map_from_entries(list((m, g))) as mg, map_from_entries(list((m, a))) as ma
  from per group by person_id
)
select person_id,
  list_transform(generate_series(date '2024-09-01', date '2026-02-01', interval 1 month),
                 lambda x: cast(coalesce(mg[cast(x as date)], 0) as bigint)) as gp_appointments,
  list_transform(generate_series(date '2024-09-01', date '2026-02-01', interval 1 month),
                 lambda x: cast(coalesce(ma[cast(x as date)], 0) as bigint)) as admissions
from per_person
