-- Numbered condition episodes per person from diagnosis and resolution codes.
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
    lower(trim(result_unit_code)) as unit
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), coded as (
  select l.*, c.cluster_id from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
)
, roles(cluster_id, condition, kind) as (
  values ('AF_DX', 'af', 0), ('AF_RES', 'af', 1), ('HYP_DX', 'hyp', 0), ('HYP_RES', 'hyp', 1),
         ('HF_DX', 'hf', 0), ('HF_RES', 'hf', 1), ('AST_DX', 'ast', 0), ('AST_RES', 'ast', 1),
         ('COPD_DX', 'copd', 0), ('COPD_RES', 'copd', 1), ('CKD_DX', 'ckd', 0), ('CKD_RES', 'ckd', 1),
         ('DEP_DX', 'dep', 0), ('DEP_RES', 'dep', 1), ('SMI_DX', 'smi', 0), ('SMI_RES', 'smi', 1),
         ('DIAB_DX', 'diab', 0), ('DIAB_RES', 'diab', 1), ('PALL_DX', 'pall', 0), ('PALL_NI', 'pall', 1)
), ev as (
  select c.person_id, r.condition, c.event_date, r.kind, c.id
  from coded c join roles r using (cluster_id)
), starts as (
  select *, case when kind = 0 and coalesce(lag(kind) over w, 1) = 1 then 1 else 0 end as s
  from ev window w as (partition by person_id, condition order by event_date, kind, id)
), numbered as (
  select *, sum(s) over (partition by person_id, condition order by event_date, kind, id
                         rows between unbounded preceding and current row) as episode_number
  from starts
)
select person_id, condition, cast(episode_number as integer) as episode_number,
  min(event_date) filter (where kind = 0) as start_date,
  max(event_date) filter (where kind = 1) as end_date,
  count(*) filter (where kind = 0) as onset_events,
  case when max(event_date) filter (where kind = 1) is not null then 'resolved' else 'active' end as status
from numbered where episode_number > 0
group by person_id, condition, episode_number
