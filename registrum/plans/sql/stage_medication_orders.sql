-- Live medication issues with their course type and BNF code.
with oranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_order
), sranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_statement
), stmts as (
  select id as medication_statement_id, lower(trim(authorisation_type_code)) as authorisation_type
  from sranked where rn = 1 and coalesce(lds_is_deleted, false) = false
)
select o.id, o.person_id, cast(o.clinical_effective_date as date) as order_date,
  o.mapped_concept_code, d.bnf_code, s.authorisation_type, o.duration_days, o.quantity_value,
  o.estimated_cost
from oranked o
left join stmts s on s.medication_statement_id = o.medication_statement_id
left join drug_dictionary d on d.snomed_code = o.mapped_concept_code
where o.rn = 1 and coalesce(o.lds_is_deleted, false) = false and o.clinical_effective_date is not null
