-- Inpatient diagnoses and procedures stacked into one cleaned long table with a vocabulary column.
with spells as (
  select distinct * from apc_spell
), raw as (
  select visit_occurrence_id, sk_patient_id, 'ICD10' as vocabulary, 1 as position,
         primary_diagnosis as c, start_date from spells
  union all
  select visit_occurrence_id, sk_patient_id, 'ICD10', cast(i + 1 as integer), secondary_diagnoses[i],
         start_date
  from spells, range(1, len(secondary_diagnoses) + 1) as t(i)
  union all
  select visit_occurrence_id, sk_patient_id, 'OPCS', cast(i as integer), procedure_codes[i], start_date
  from spells, range(1, len(procedure_codes) + 1) as t(i)
), cleaned as (
  select visit_occurrence_id, sk_patient_id, vocabulary, position, start_date,
    case when vocabulary = 'OPCS' then upper(trim(c))
         else regexp_replace(regexp_replace(upper(trim(c)), '\.', '', 'g'), '[X\-]+$', '') end as bare
  from raw
)
select distinct visit_occurrence_id, sk_patient_id, vocabulary, position,
  case when vocabulary = 'ICD10' and length(bare) > 3 then substr(bare, 1, 3) || '.' || substr(bare, 4)
       else bare end as code,
  start_date
from cleaned where bare is not null and length(bare) > 0
