-- Prescribing volume and cost per practice, financial year and drug section.
with orders as (
  select * from (select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from medication_order)
  where rn = 1 and coalesce(lds_is_deleted, false) = false and clinical_effective_date is not null
), statements as (
  select id, lower(trim(authorisation_type_code)) as kind
  from (select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from medication_statement)
  where rn = 1 and coalesce(lds_is_deleted, false) = false
), records as (
  select id, registered_practice_code
  from (select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient) where rn = 1
)
select coalesce(r.registered_practice_code, 'unknown') as practice_code,
  cast(year(clinical_effective_date) - case when month(clinical_effective_date) < 4 then 1 else 0 end as integer) as fiscal_year,
  coalesce(substr(d.bnf_code, 1, 4), 'unknown') as bnf_section,
  count(*) as orders, count(distinct o.person_id) as people, sum(o.estimated_cost) as total_cost,
  avg(o.estimated_cost) as mean_cost,
  count(*) filter (where s.kind in ('repeat', 'repeat dispensing')) as repeat_orders,
  count(*) filter (where s.kind = 'acute') as acute_orders
from orders o left join statements s on s.id = o.medication_statement_id
left join drug_dictionary d on d.snomed_code = o.mapped_concept_code
left join records r on r.id = o.patient_id
group by all
