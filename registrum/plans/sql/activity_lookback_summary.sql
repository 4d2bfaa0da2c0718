-- Per-person counts of admissions, GP appointments and prescriptions over 1, 3 and 12 months.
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
, oranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_order
), rx as (
  select id, person_id, cast(clinical_effective_date as date) as d from oranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false and clinical_effective_date is not null
), ev as (
  select person_id, start_date as d, 'adm' as kind,
    coalesce(starts_with(spell_admission_method, '2'), false) as emerg from person_spells
  union all select person_id, d, 'gp', false from finished
  union all select person_id, d, 'rx', false from rx
), win as (
  select *, d > date '2026-02-28' as m1, d > date '2025-12-31' as m3, d > date '2025-03-31' as m12
  from ev where d > date '2025-03-31' and d <= date '2026-03-31'
)
select person_id,
  count(*) filter (where kind = 'adm' and m1) as adm_1m,
  count(*) filter (where kind = 'adm' and m3) as adm_3m,
  count(*) filter (where kind = 'adm') as adm_12m,
  count(*) filter (where kind = 'adm' and emerg) as emerg_12m,
  count(*) filter (where kind = 'gp' and m1) as gp_1m,
  count(*) filter (where kind = 'gp' and m3) as gp_3m,
  count(*) filter (where kind = 'gp') as gp_12m,
  count(*) filter (where kind = 'rx' and m3) as rx_3m,
  count(*) filter (where kind = 'rx') as rx_12m
from win group by person_id
