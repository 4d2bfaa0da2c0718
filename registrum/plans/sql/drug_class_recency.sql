-- Latest issue per person and drug class at 2026-03-31 with 3, 6 and 12 month flags.
with ranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_order
), live as (
  select id, person_id, cast(clinical_effective_date as date) as order_date, mapped_concept_code
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false and clinical_effective_date is not null
), classes(drug_class, prefix) as (
  values ('ace_inhibitor', '0205051'), ('arb', '0205052'), ('allergy', '0304'),
         ('antibacterial', '0501'), ('anticoagulant', '020802'), ('antidepressant', '0403'),
         ('antiplatelet', '0209'), ('antipsychotic', '040201'), ('antipsychotic', '040202'),
         ('beta_blocker', '0204'), ('glycoside', '020101'), ('diabetes', '0601'),
         ('inhaled_corticosteroid', '0302'), ('lithium', '040203'), ('statin', '021201')
), orders as (
  select distinct l.id, l.person_id, l.order_date, k.drug_class
  from live l join drug_dictionary d on d.snomed_code = l.mapped_concept_code
  join classes k on starts_with(d.bnf_code, k.prefix)
  where l.order_date <= date '2026-03-31'
)
select person_id, drug_class, max(order_date) as latest_order_date, count(*) as orders_total,
  bool_or(order_date >= date '2025-12-31') as in_last_3_months,
  bool_or(order_date >= date '2025-09-30') as in_last_6_months,
  bool_or(order_date >= date '2025-03-31') as in_last_12_months
from orders group by person_id, drug_class
