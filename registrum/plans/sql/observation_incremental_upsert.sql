-- The upserted observation target after both runs: each id's latest loaded version.
select id, person_id, mapped_concept_code, result_value, lds_is_deleted, lds_start_date_time from (
  select *, row_number() over (
    partition by id
    order by lds_start_date_time desc, person_id desc nulls last, mapped_concept_code desc nulls last,
             result_value desc nulls last, lds_is_deleted desc nulls last) as rn
  from observation)
where rn = 1
