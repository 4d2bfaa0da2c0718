-- Cervical screening status and due date for women aged 25-64 at 2026-03-31.
with ranked as (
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
), live as (
  select *,
    case when clinical_effective_date is null then date '1900-01-01'
         when cast(clinical_effective_date as date) > cast(date_recorded as date)
           then cast(date_recorded as date)
         else cast(clinical_effective_date as date) end as event_date,
    coalesce(clinical_effective_date, timestamp '1900-01-01 00:00:00') as ts
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), coded as (
  select l.*, c.cluster_id from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
), pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as prn from patient
), recs as (
  select p.*, pp.person_id
  from pranked p join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = p.id
  where p.prn = 1 and coalesce(p.lds_is_deleted, false) = false and not p.is_dummy_patient
), demo0 as (
  select person_id,
    coalesce(max_by(gender_code, (lds_start_date_time, id)) filter (where gender_code in ('F', 'M')),
             case when bool_or(gender_code = 'U') then 'U' end) as gender,
    coalesce(max_by(birth_year, (lds_start_date_time, id))
               filter (where birth_year is not null and birth_month is not null),
             max_by(birth_year, (lds_start_date_time, id))) as birth_year,
    max_by(birth_month, (lds_start_date_time, id))
      filter (where birth_year is not null and birth_month is not null) as birth_month,
    max_by(death_year, (lds_start_date_time, id))
      filter (where death_year is not null and death_month is not null) as dy,
    max_by(death_month, (lds_start_date_time, id))
      filter (where death_year is not null and death_month is not null) as dm
  from recs group by person_id
), demo as (
  select person_id, gender, birth_year, birth_month,
    case when dm between 1 and 12 then make_date(dy, dm, 15) end as death_date,
    cast(floor(((year(d) - birth_year) * 12 + (month(d) - coalesce(birth_month, 1))) / 12.0)
         as integer) as age,
    coalesce(death_date <= date '2026-03-31', false) as is_deceased
  from (select *, case when dm between 1 and 12 then make_date(dy, dm, 15) end as death_date,
          case when dm between 1 and 12 and make_date(dy, dm, 15) < date '2026-03-31'
               then make_date(dy, dm, 15) else date '2026-03-31' end as d
        from demo0)
)
, last as (
  select person_id, max(event_date) filter (where cluster_id = 'CERV_SCR') as s,
    max(event_date) filter (where cluster_id = 'CERV_UNS') as u
  from coded where cluster_id in ('CERV_SCR', 'CERV_UNS') and event_date <= date '2026-03-31'
  group by person_id
), women as (
  select d.person_id, d.age, l.s, l.u, case when d.age <= 49 then 1277 else 2007 end as days
  from demo d left join last l using (person_id)
  where d.gender = 'F' and not d.is_deceased and d.age between 25 and 64
)
select person_id, age, s as last_screen_date, cast(s + days as date) as due_date,
  case when u is not null and (s is null or u >= s) then 'unsuitable'
       when s is null then 'never_screened'
       when datediff('day', s, date '2026-03-31') <= days then 'up_to_date'
       else 'overdue' end as status
from women
