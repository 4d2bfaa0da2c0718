-- One row per living person with a flag per register and multimorbidity counts at 2026-03-31.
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
  select *,
    case when clinical_effective_date is null then date '1900-01-01'
         when cast(clinical_effective_date as date) > cast(date_recorded as date)
           then cast(date_recorded as date)
         else cast(clinical_effective_date as date) end as event_date,
    coalesce(clinical_effective_date, timestamp '1900-01-01 00:00:00') as ts
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), coded as (
  select l.person_id, l.ts, l.event_date, c.cluster_id from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
), pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as prn from patient
), recs as (
  select p.*, pp.person_id
  from pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.prn = 1 and coalesce(p.lds_is_deleted, false) = false and not p.is_dummy_patient
), demo as (
  select person_id,
    coalesce(max_by(birth_year, (lds_start_date_time, id))
               filter (where birth_year is not null and birth_month is not null),
             max_by(birth_year, (lds_start_date_time, id))) as birth_year,
    max_by(death_year, (lds_start_date_time, id))
      filter (where death_year is not null and death_month is not null) as dy,
    max_by(death_month, (lds_start_date_time, id))
      filter (where death_year is not null and death_month is not null) as dm
  from recs group by person_id
), alive as (
  select person_id, 2026 - birth_year as age from demo
  where not coalesce(dm between 1 and 12 and make_date(dy, dm, 15) <= date '2026-03-31', false)
), ev as (
  select person_id,
    max(ts) filter (where cluster_id = 'DIAB_DX') as diab_d, max(ts) filter (where cluster_id = 'DIAB_RES') as diab_r,
    max(ts) filter (where cluster_id = 'AF_DX') as af_d, max(ts) filter (where cluster_id = 'AF_RES') as af_r,
    max(ts) filter (where cluster_id = 'HF_DX') as hf_d, max(ts) filter (where cluster_id = 'HF_RES') as hf_r,
    max(ts) filter (where cluster_id = 'HYP_DX') as hyp_d, max(ts) filter (where cluster_id = 'HYP_RES') as hyp_r,
    max(ts) filter (where cluster_id = 'DEP_DX') as dep_d, max(ts) filter (where cluster_id = 'DEP_RES') as dep_r,
    max(ts) filter (where cluster_id = 'PALL_DX') as pall_d, max(ts) filter (where cluster_id = 'PALL_NI') as pall_r,
    max(ts) filter (where cluster_id = 'AST_DX') as ast_d, max(ts) filter (where cluster_id = 'AST_RES') as ast_r,
    max(ts) filter (where cluster_id = 'CKD_DX') as ckd_d, max(ts) filter (where cluster_id = 'CKD_12') as ckd_12,
    max(ts) filter (where cluster_id = 'CKD_RES') as ckd_r
  from coded where ts <= timestamp '2026-03-31 23:59:59.999999' group by person_id
), ever as (
  select person_id,
    bool_or(cluster_id = 'CHD_DX') as chd, bool_or(cluster_id = 'STROKE_DX') as stroke,
    bool_or(cluster_id = 'DEM_DX') as dementia
  from coded where event_date <= date '2026-03-31' group by person_id
), oranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as orn
  from medication_order
), ast_drug as (
  select distinct o.person_id from oranked o
  join (select distinct code from codeset where upper(trim(cluster_id)) = 'AST_DRUG') c
    on c.code = o.mapped_concept_code
  where o.orn = 1 and coalesce(o.lds_is_deleted, false) = false
    and cast(o.clinical_effective_date as date) between date '2025-03-31' and date '2026-03-31'
), flags as (
  select a.person_id,
    coalesce(e.diab_d is not null and (e.diab_r is null or e.diab_d > e.diab_r) and d.age >= 17, false) as diab,
    coalesce(e.af_d is not null and (e.af_r is null or e.af_d > e.af_r), false) as af,
    coalesce(e.hf_d is not null and (e.hf_r is null or e.hf_d > e.hf_r), false) as hf,
    coalesce(e.hyp_d is not null and (e.hyp_r is null or e.hyp_d > e.hyp_r) and d.age >= 18, false) as hyp,
    coalesce(e.dep_d is not null and (e.dep_r is null or e.dep_d > e.dep_r) and d.age >= 18
             and e.dep_d >= timestamp '2006-04-01', false) as dep,
    coalesce(e.pall_d is not null and (e.pall_r is null or e.pall_d >= e.pall_r)
             and e.pall_d >= timestamp '2008-04-01', false) as pall,
    coalesce(e.ast_d is not null and (e.ast_r is null or e.ast_d > e.ast_r) and d.age >= 6
             and g.person_id is not null, false) as ast,
    coalesce(e.ckd_d is not null and (e.ckd_12 is null or e.ckd_d > e.ckd_12)
             and (e.ckd_r is null or e.ckd_d > e.ckd_r) and d.age >= 18, false) as ckd,
    coalesce(v.chd, false) as chd, coalesce(v.stroke, false) as stroke,
    coalesce(v.dementia, false) as dementia
  from alive a left join ev e using (person_id) left join ever v using (person_id)
  left join (select person_id, 2026 - birth_year as age from demo) d using (person_id)
  left join ast_drug g using (person_id)
)
select *,
  cast(diab as integer) + cast(af as integer) + cast(hf as integer) + cast(hyp as integer)
    + cast(dep as integer) + cast(pall as integer) + cast(ast as integer) + cast(ckd as integer)
    + cast(chd as integer) + cast(stroke as integer) + cast(dementia as integer) as n_conditions,
  cast(diab as integer) + cast(af as integer) + cast(hf as integer) + cast(hyp as integer)
    + cast(dep as integer) + cast(pall as integer) + cast(ast as integer) + cast(ckd as integer)
    + cast(chd as integer) + cast(stroke as integer) + cast(dementia as integer) >= 2 as is_multimorbid
from flags
