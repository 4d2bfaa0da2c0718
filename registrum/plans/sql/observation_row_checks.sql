-- Failing raw observation rows per id, load time and rule.
with bp as (
  select distinct code from codeset
  where upper(trim(cluster_id)) in ('SYS_BP', 'DIA_BP', 'SYS_BP_HOME', 'DIA_BP_HOME')
), rows as (
  select o.*, b.code is not null as is_bp from observation o left join bp b on b.code = o.mapped_concept_code
), rules as (
  select id, lds_start_date_time, 'person_null' as rule from rows where person_id is null
  union all select id, lds_start_date_time, 'placeholder_patient' from rows where patient_id = '1'
  union all select id, lds_start_date_time, 'clinical_null' from rows where clinical_effective_date is null
  union all select id, lds_start_date_time, 'future_date' from rows
    where cast(clinical_effective_date as date) > date '2026-07-31'
  union all select id, lds_start_date_time, 'clinical_after_recorded' from rows
    where cast(clinical_effective_date as date) > cast(date_recorded as date)
  union all select id, lds_start_date_time, 'bp_out_of_range' from rows
    where is_bp and (result_value is null or result_value < 20 or result_value > 350)
)
select id, lds_start_date_time, rule, count(*) as n from rules group by id, lds_start_date_time, rule
