-- For each inpatient spell, the person's spells in the 12 calendar months up to and including it.
with spells as (
  select distinct visit_occurrence_id, sk_patient_id, start_date
  from apc_spell where sk_patient_id is not null
)
select visit_occurrence_id, sk_patient_id, start_date,
  count(*) over (partition by sk_patient_id order by start_date
                 range between interval 12 month preceding and current row) as prior_12m
from spells
