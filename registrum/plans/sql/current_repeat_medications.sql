-- Repeat drugs still supplied on 2026-03-31, counted per person with their BNF chapters.
with oranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_order
), sranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_statement
), orders as (
  select o.id, o.person_id, cast(o.clinical_effective_date as date) as order_date,
    o.mapped_concept_code, d.bnf_code, lower(trim(s.authorisation_type_code)) as auth, o.duration_days
  from oranked o
  left join (select * from sranked where rn = 1 and coalesce(lds_is_deleted, false) = false) s
    on s.id = o.medication_statement_id
  left join drug_dictionary d on d.snomed_code = o.mapped_concept_code
  where o.rn = 1 and coalesce(o.lds_is_deleted, false) = false and o.clinical_effective_date is not null
), latest as (
  select * from (
    select *, row_number() over (partition by person_id, mapped_concept_code
                                 order by order_date desc, id desc) as pick
    from orders where auth in ('repeat', 'repeat dispensing') and order_date <= date '2026-03-31')
  where pick = 1
)
select person_id, count(distinct mapped_concept_code) as n_current,
  coalesce(list_sort(list(distinct substr(bnf_code, 1, 2)) filter (where bnf_code is not null)),
           []) as bnf_chapters
from latest
where order_date + cast(coalesce(duration_days, 28) as integer) >= date '2026-03-31'
group by person_id
