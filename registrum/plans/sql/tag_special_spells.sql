-- Cancer, dialysis and maternity flags per inpatient spell from cleaned diagnoses and specialty.
with spells as (
  select distinct visit_occurrence_id, sk_patient_id, start_date, treatment_function_code,
    primary_diagnosis, secondary_diagnoses
  from apc_spell
), dx as (
  select visit_occurrence_id, primary_diagnosis as c from spells
  union all
  select visit_occurrence_id, unnest(secondary_diagnoses) from spells
), cleaned as (
  select visit_occurrence_id,
    regexp_replace(regexp_replace(upper(trim(c)), '\.', '', 'g'), '[X\-]+$', '') as bare from dx
), codes as (
  select visit_occurrence_id,
    case when length(bare) > 3 then substr(bare, 1, 3) || '.' || substr(bare, 4) else bare end as code
  from cleaned where length(bare) > 0
), flags as (
  select visit_occurrence_id, bool_or(starts_with(code, 'C')) as cancer,
    bool_or(starts_with(code, 'Z49') or starts_with(code, 'Z99.2')) as dialysis,
    bool_or(starts_with(code, 'O')) as maternity
  from codes group by visit_occurrence_id
)
select s.visit_occurrence_id, s.sk_patient_id, s.start_date,
  coalesce(f.cancer, false) as is_cancer,
  coalesce(f.dialysis, false) or trim(s.treatment_function_code) = '361' as is_dialysis,
  coalesce(f.maternity, false) or trim(s.treatment_function_code) in ('501', '560') as is_maternity
from spells s left join flags f using (visit_occurrence_id)
