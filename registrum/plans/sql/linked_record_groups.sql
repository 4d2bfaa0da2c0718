-- Patient records joined by any chain of shared people or pseudonyms.
with recursive pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), recs as (
  select id, sk_patient_id from pranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false and not is_dummy_patient
), named as (
  select distinct r.id, p.person_id from recs r join patient_person p on p.patient_id = r.id
  where p.person_id is not null
), links as (
  select a.id as a, b.id as b from named a join named b using (person_id)
  union
  select a.id, b.id from recs a join recs b using (sk_patient_id)
), reach as (
  select id as a, id as b from recs
  union
  select r.a, l.b from reach r join links l on l.a = r.b
), grouped as (
  select a as id, min(b) as group_id from reach group by a
), sizes as (
  select group_id, count(distinct g.id) as records, count(distinct person_id) as people,
    count(distinct sk_patient_id) as pseudonyms
  from grouped g join recs using (id) left join named using (id) group by group_id
)
select id as patient_id, group_id, records, people, pseudonyms, people > 1 or pseudonyms > 1 as needs_review
from grouped join sizes using (group_id)
