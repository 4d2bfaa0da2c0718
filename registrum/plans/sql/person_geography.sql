-- Each person's current small area and dwelling hash from the newest open address.
select person_id, lsoa_code, postcode_hash, cast(start_date as date) as start_date from (
  select *, row_number() over (partition by person_id
                               order by start_date desc, lds_start_date_time desc, id desc) as pick
  from patient_address where end_date is null and start_date is not null)
where pick = 1
