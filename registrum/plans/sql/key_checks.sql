-- Uniqueness and foreign-key violations per check.
select check_name, violations, violations = 0 as passed from (
with oranked as (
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
), staged as (
  select * from oranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), mranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_order
), orders as (
  select * from mranked where rn = 1 and coalesce(lds_is_deleted, false) = false
)
select 'observation_id_unique' as check_name,
  (select count(*) from (select id from staged group by id having count(*) > 1)) as violations
union all
select 'raw_observation_id_repeats',
  (select count(*) from (select id from observation group by id having count(*) > 1))
union all
select 'order_statement_fk',
  (select count(*) from orders o where o.medication_statement_id is not null
     and not exists (select 1 from medication_statement s where s.id = o.medication_statement_id))
union all
select 'observation_person_fk',
  (select count(*) from staged s
   where not exists (select 1 from patient_person p where p.person_id = s.person_id))
union all
select 'spell_id_repeats',
  (select count(*) from (select visit_occurrence_id from apc_spell group by visit_occurrence_id
                         having count(*) > 1))
)
