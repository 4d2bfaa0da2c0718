-- Prevalence and new cases of ten conditions by month and financial year, per practice and overall.
with pranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn from patient
), plive as (
  select * from pranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false and not is_dummy_patient
), recs as (
  select l.*, pp.person_id
  from plive l join (select distinct patient_id, person_id from patient_person) pp
    on pp.patient_id = l.id
), death as (
  select person_id,
    case when max_by(death_month, (lds_start_date_time, id)) between 1 and 12 then
      make_date(max_by(death_year, (lds_start_date_time, id)),
                max_by(death_month, (lds_start_date_time, id)), 15) end as death_date
  from recs where death_year is not null and death_month is not null group by person_id
), eranked as (
  select *, row_number() over (partition by id order by lds_start_date_time desc) as rn
  from episode_of_care
), ep as (
  select id, person_id, organisation_code_publisher as practice_code,
    cast(episode_of_care_start_date as date) as start_date,
    case when cast(episode_of_care_end_date as date) >= cast(episode_of_care_start_date as date)
         then cast(episode_of_care_end_date as date) end as end_date
  from eranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and episode_type_source_code = 'Regular' and episode_of_care_start_date is not null
    and not (coalesce(episode_status_source_code, '') = 'Left' and episode_of_care_end_date is null)
), capped as (
  select e.id, e.person_id, e.practice_code, e.start_date,
    case when d.death_date is not null and (e.end_date is null or d.death_date < e.end_date)
         then d.death_date else e.end_date end as end_date
  from ep e left join death d using (person_id)
  where d.death_date is null or e.start_date <= d.death_date
)
, ranked as (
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
    lower(trim(result_unit_code)) as unit
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), coded as (
  select l.*, c.cluster_id from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
)
, roles(cluster_id, condition, kind) as (
  values ('AF_DX', 'af', 0), ('AF_RES', 'af', 1), ('HYP_DX', 'hyp', 0), ('HYP_RES', 'hyp', 1),
         ('HF_DX', 'hf', 0), ('HF_RES', 'hf', 1), ('AST_DX', 'ast', 0), ('AST_RES', 'ast', 1),
         ('COPD_DX', 'copd', 0), ('COPD_RES', 'copd', 1), ('CKD_DX', 'ckd', 0), ('CKD_RES', 'ckd', 1),
         ('DEP_DX', 'dep', 0), ('DEP_RES', 'dep', 1), ('SMI_DX', 'smi', 0), ('SMI_RES', 'smi', 1),
         ('DIAB_DX', 'diab', 0), ('DIAB_RES', 'diab', 1), ('PALL_DX', 'pall', 0), ('PALL_NI', 'pall', 1)
), ev as (
  select c.person_id, r.condition, c.event_date, r.kind, c.id
  from coded c join roles r using (cluster_id)
), starts as (
  select *, case when kind = 0 and coalesce(lag(kind) over w, 1) = 1 then 1 else 0 end as s
  from ev window w as (partition by person_id, condition order by event_date, kind, id)
), numbered as (
  select *, sum(s) over (partition by person_id, condition order by event_date, kind, id
                         rows between unbounded preceding and current row) as episode_number
  from starts
)
, episodes as (
select person_id, condition, cast(episode_number as integer) as episode_number,
  min(event_date) filter (where kind = 0) as start_date,
  max(event_date) filter (where kind = 1) as end_date,
  count(*) filter (where kind = 0) as onset_events,
  case when max(event_date) filter (where kind = 1) is not null then 'resolved' else 'active' end as status
from numbered where episode_number > 0
group by person_id, condition, episode_number
)
, demo as (
  select person_id,
    coalesce(max_by(birth_year, (lds_start_date_time, id))
               filter (where birth_year is not null and birth_month is not null),
             max_by(birth_year, (lds_start_date_time, id))) as birth_year,
    max_by(birth_month, (lds_start_date_time, id))
      filter (where birth_year is not null and birth_month is not null) as birth_month
  from recs group by person_id
), months as (
  select cast(m as date) as month_start, cast(last_day(cast(m as date)) as date) as month_end
  from unnest(generate_series(date '2021-03-01', date '2026-02-01', interval 1 month)) as t(m)
), reg_months as (
  select * from (
    select c.person_id, c.practice_code, m.month_start, m.month_end,
      row_number() over (partition by c.person_id, m.month_start
                         order by c.start_date desc, c.id desc) as pick
    from capped c join months m
      on c.start_date <= m.month_end and (c.end_date is null or c.end_date >= m.month_start))
  where pick = 1
)
, periods as (
  select person_id, month_start, month_end, p.period, practice,
    case when p.period = 'month' then month_start
         else make_date(year(month_start) - case when month(month_start) < 4 then 1 else 0 end, 4, 1) end as period_start
  from (select *, practice_code as practice from reg_months union all select *, 'all' from reg_months)
  cross join (values ('month'), ('fiscal_year')) as p(period)
), size as (
  select period, period_start, practice, count(distinct person_id) as people from periods group by all
), cases as (
  select r.period, r.period_start, r.practice, e.condition, count(distinct r.person_id) as with_condition,
    count(distinct r.person_id) filter (where date_trunc('month', e.start_date) = r.month_start) as new_cases
  from periods r join episodes e
    on e.person_id = r.person_id and e.start_date <= r.month_end and (e.end_date is null or e.end_date > r.month_end)
  group by all
)
select s.period, s.period_start, s.practice as practice_code, k.condition, s.people,
  coalesce(c.with_condition, 0) as with_condition, coalesce(c.new_cases, 0) as new_cases,
  coalesce(c.with_condition, 0) / s.people as prevalence, 1000 * coalesce(c.new_cases, 0) / s.people as incidence
from size s cross join (select distinct condition from roles) k
left join cases c on c.period = s.period and c.period_start = s.period_start
  and c.practice is not distinct from s.practice and c.condition = k.condition
