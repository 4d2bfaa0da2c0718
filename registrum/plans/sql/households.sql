-- Dwellings by shared address hash of people's current addresses, sized, with members.
with cur as (
  select person_id, postcode_hash, cast(start_date as date) as start_date from (
    select *, row_number() over (partition by person_id
                                 order by start_date desc, lds_start_date_time desc, id desc) as pick
    from patient_address where end_date is null and start_date is not null)
  where pick = 1 and postcode_hash is not null
)
select postcode_hash, count(distinct person_id) as members, max(start_date) as newest_start,
  list_sort(list(distinct person_id)) as member_ids
from cur group by postcode_hash
