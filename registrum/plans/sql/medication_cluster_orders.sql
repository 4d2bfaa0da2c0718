-- Dated live medication issues per person for every drug cluster.
with ranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from medication_order
), live as (
  select * from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false and clinical_effective_date is not null
)
select distinct l.id, l.person_id, c.cluster_id, cast(l.clinical_effective_date as date) as order_date,
  l.mapped_concept_code
from live l
join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset
      where upper(trim(cluster_id)) like '%\_DRUG' escape '\') c
  on l.mapped_concept_code = c.code
