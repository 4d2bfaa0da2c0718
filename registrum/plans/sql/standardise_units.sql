-- Heights, weights and ALT results in standard units, with implausible values rejected.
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
  select *, lower(trim(result_unit_code)) as unit
  from ranked
  where rn = 1 and coalesce(lds_is_deleted, false) = false
    and person_id is not null and coalesce(patient_id, '') <> '1'
), coded as (
  select l.*, c.cluster_id from live l
  join (select distinct upper(trim(cluster_id)) as cluster_id, code from codeset) c
    on l.mapped_concept_code = c.code
)
, rules(cluster_id, measure, lo, hi, std1, std2, conv_unit, factor) as (
  values ('HEIGHT', 'height', 50.0, 250.0, 'cm', null, 'm', 100.0),
         ('WEIGHT', 'weight', 10.0, 500.0, 'kg', null, 'g', 0.001),
         ('ALT', 'alt', 1.0, 2000.0, 'u/l', 'iu/l', null, null)
), ev as (
  select c.id, c.person_id, r.measure, c.result_value as v, c.result_unit_code as raw_unit, c.unit,
    r.lo, r.hi, r.std1, r.std2, r.conv_unit, r.factor
  from coded c join rules r using (cluster_id) where c.result_value is not null
)
select id, person_id, measure, v as raw_value, raw_unit,
  case when unit in (std1, std2) and v between lo and hi then v
       when unit = conv_unit and v * factor between lo and hi then v * factor
       when v between lo and hi then v end as value,
  case when unit in (std1, std2) and v between lo and hi then 'standard_unit'
       when unit = conv_unit and v * factor between lo and hi then 'converted'
       when v between lo and hi then 'in_bounds' else 'rejected' end as reason
from ev
