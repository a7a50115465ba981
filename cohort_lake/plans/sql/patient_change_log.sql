with p as (
  select distinct patient_id, germline_sample_id, tumor_type, stage_at_diagnosis, age_at_diagnosis,
         sex_at_birth, ancestry_super_pop, ancestry_pop, diagnosis_date, primary_surgery_date,
         trial_id, treatment_arm, consented_for_research, cast(ingested_at as timestamp) as ingested_at
  from patients),
v as (
  select patient_id, ingested_at,
         unnest(['germline_sample_id', 'tumor_type', 'stage_at_diagnosis', 'age_at_diagnosis',
                 'sex_at_birth', 'ancestry_super_pop', 'ancestry_pop', 'diagnosis_date',
                 'primary_surgery_date', 'trial_id', 'treatment_arm', 'consented_for_research']) as column_name,
         unnest([germline_sample_id, tumor_type, stage_at_diagnosis, cast(age_at_diagnosis as varchar),
                 sex_at_birth, ancestry_super_pop, ancestry_pop, cast(diagnosis_date as varchar),
                 cast(primary_surgery_date as varchar), trial_id, treatment_arm,
                 cast(consented_for_research as varchar)]) as value
  from p),
c as (
  select patient_id, ingested_at as changed_at, column_name,
         lag(value) over w as old_value, value as new_value,
         lag(ingested_at) over w as prev_ts
  from v window w as (partition by patient_id, column_name order by ingested_at))
select patient_id, changed_at, column_name, old_value, new_value
from c where prev_ts is not null and old_value is distinct from new_value
