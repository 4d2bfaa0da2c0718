-- Two years of GP appointments and inpatient spells for people on the heart failure register.
with ranked as (
  -- copies tied on load time are ordered by their values, a value before NULL
  select *, row_number() over (partition by id
                               order by lds_start_date_time desc, patient_id desc nulls last, person_id desc nulls last,
                               clinical_effective_date desc nulls last, date_recorded desc nulls last,
                               mapped_concept_code desc nulls last,
                               observation_source_concept_id desc nulls last,
                               episodicity_concept_id desc nulls last, result_value desc nulls last,
                               result_unit_code desc nulls last, age_at_event desc nulls last,
                               record_owner_organisation_code desc nulls last,
                               lds_is_deleted desc nulls last) as rn
  from observation
), live as (
  select * from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), rules(register, dx, res, min_age, dx_from, tie_keeps) as (
  values ('af', 'AF_DX', 'AF_RES', null, null, false),
         ('hf', 'HF_DX', 'HF_RES', null, null, false),
         ('hyp', 'HYP_DX', 'HYP_RES', 18, null, false),
         ('dep', 'DEP_DX', 'DEP_RES', 18, timestamp '2006-04-01', false),
         ('pall', 'PALL_DX', 'PALL_NI', null, timestamp '2008-04-01', true)
), ev as (
  select l.person_id, c.cluster_id,
         coalesce(l.clinical_effective_date, timestamp '1900-01-01 00:00:00') as ts
  from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
  where coalesce(l.clinical_effective_date, timestamp '1900-01-01 00:00:00')
        <= timestamp '2026-03-31 23:59:59.999999'
), per as (
  select e.person_id, r.register,
    max(e.ts) filter (where e.cluster_id = r.dx) as d,
    max(e.ts) filter (where e.cluster_id = r.res) as r
  from ev e join rules r on e.cluster_id in (r.dx, r.res)
  group by e.person_id, r.register
), pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), recs as (
  select p.*, pp.person_id
  from pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.rn = 1 and coalesce(p.lds_is_deleted, false) = false and not p.is_dummy_patient
), birth as (
  select person_id,
    coalesce(max_by(birth_year, (lds_start_date_time, id))
               filter (where birth_year is not null and birth_month is not null),
             max_by(birth_year, (lds_start_date_time, id))) as birth_year
  from recs group by person_id
)
, a_ranked as (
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
  from a_ranked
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
, t_spells as (
  select distinct visit_occurrence_id, sk_patient_id, start_date, treatment_function_code,
    primary_diagnosis, secondary_diagnoses
  from apc_spell
), t_dx as (
  select visit_occurrence_id, primary_diagnosis as c from t_spells
  union all
  select visit_occurrence_id, unnest(secondary_diagnoses) from t_spells
), t_cleaned as (
  select visit_occurrence_id,
    regexp_replace(regexp_replace(upper(trim(c)), '\.', '', 'g'), '[X\-]+$', '') as bare from t_dx
), t_codes as (
  select visit_occurrence_id,
    case when length(bare) > 3 then substr(bare, 1, 3) || '.' || substr(bare, 4) else bare end as code
  from t_cleaned where length(bare) > 0
), t_flags as (
  select visit_occurrence_id, bool_or(starts_with(code, 'C')) as cancer,
    bool_or(starts_with(code, 'Z49') or starts_with(code, 'Z99.2')) as dialysis,
    bool_or(starts_with(code, 'O')) as maternity
  from t_codes group by visit_occurrence_id
), special as (
select s.visit_occurrence_id, s.sk_patient_id, s.start_date,
  coalesce(f.cancer, false) as is_cancer,
  coalesce(f.dialysis, false) or trim(s.treatment_function_code) = '361' as is_dialysis,
  coalesce(f.maternity, false) or trim(s.treatment_function_code) in ('501', '560') as is_maternity
from t_spells s left join t_flags f using (visit_occurrence_id)
)
, hf as (
  select p.person_id from per p join rules ru using (register) left join birth b using (person_id)
  where p.register = 'hf' and p.d is not null and (p.r is null or p.d > p.r)
), k_pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as krn from patient
), sk_person as (
  select distinct p.sk_patient_id, pp.person_id
  from k_pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.krn = 1 and coalesce(p.lds_is_deleted, false) = false and p.sk_patient_id is not null
), events as (
  select a.person_id, 'gp' as setting, a.id as event_id, cast(a.start_date as date) as event_date,
    false as excluded_from_summary
  from appts a where a.outcome = 'attended'
  union all
  select k.person_id, 'inpatient', s.visit_occurrence_id, s.start_date,
    s.is_cancer or s.is_dialysis or s.is_maternity
  from special s join sk_person k using (sk_patient_id)
)
select e.* from events e join hf using (person_id)
where e.event_date > date '2024-03-31' and e.event_date <= date '2026-03-31'
