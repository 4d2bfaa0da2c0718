-- Emergency inpatients of the busiest hospital and controls from elsewhere, with their conditions.
with spells as (
  select distinct * from apc_spell where sk_patient_id is not null
), urgent as (
  select * from spells
  where spell_admission_method like '2%' and start_date between date '2025-01-01' and date '2026-03-31'
), busiest as (
  select provider_code from urgent group by 1 order by count(*) desc, provider_code limit 1
), raw as (
  select sk_patient_id, regexp_replace(regexp_replace(upper(trim(c)), '\.', '', 'g'), '[X\-]+$', '') as bare
  from (select sk_patient_id, unnest(list_append(secondary_diagnoses, primary_diagnosis)) as c from spells)
), codes as (
  select distinct sk_patient_id,
    case when length(bare) > 3 then substr(bare, 1, 3) || '.' || substr(bare, 4) else bare end as code
  from raw where bare <> ''
), prefixes(name, starts) as (
  values ('heart_failure', string_split('I50', ' ')),
    ('copd', string_split('J43 J44', ' ')),
    ('dementia', string_split('F00 F01 F02 F03 G30', ' ')),
    ('renal_failure', string_split('N18.6 Z99.2', ' ')),
    ('lung_fibrosis', string_split('J84', ' ')),
    ('parkinsons', string_split('G20', ' ')),
    ('kidney', string_split('N18', ' ')),
    ('liver_failure', string_split('K72 K70.4', ' ')),
    ('alcohol', string_split('F10.2', ' ')),
    ('bronchiectasis', string_split('J47', ' ')),
    ('atrial_fibrillation', string_split('I48', ' ')),
    ('cerebrovascular', string_split('I60 I61 I62 I63 I64 I65 I66 I67 I68 I69', ' ')),
    ('peripheral_vascular', string_split('I70.2 I73 I74', ' ')),
    ('pulmonary_heart', string_split('I26 I27 I28', ' ')),
    ('coronary', string_split('I20 I21 I22 I23 I24 I25', ' ')),
    ('osteoporosis', string_split('M80 M81', ' ')),
    ('arthritis', string_split('M05 M06', ' ')),
    ('chronic_liver', string_split('K70 K73 K74', ' '))
), found as (
  select sk_patient_id, list(distinct name order by name) as conditions
  from codes join (select name, unnest(starts) as start from prefixes) on starts_with(code, start) group by 1
), records as (
  select * from (select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient)
  where rn = 1 and coalesce(lds_is_deleted, false) = false and sk_patient_id is not null
), people as (
  select sk_patient_id, max_by(struct_pack(b := birth_year, d := death_year), (lds_start_date_time, id)) as p
  from records group by 1
), admitted as (
  select sk_patient_id, count(*) as emergency_spells, max(start_date) as last_admission,
    bool_or(provider_code = (select provider_code from busiest)) as high from urgent group by 1
)
select sk_patient_id, case when high then 'high_risk' else 'control' end as cohort, conditions,
  cast(len(conditions) as integer) as n_conditions, emergency_spells, last_admission
from admitted join found using (sk_patient_id) join people using (sk_patient_id)
where year(last_admission) - p.b >= 18 and p.d is null
