-- Type-2 patient versions on the default check columns (tumor type, stage, trial, arm):
-- a version opens at a patient's first extract and whenever a check column differs
-- (null equals null) from that patient's previous extract.
with p as (
  select distinct patient_id, germline_sample_id, tumor_type, stage_at_diagnosis,
         cast(age_at_diagnosis as integer) as age_at_diagnosis, sex_at_birth,
         ancestry_super_pop as ancestry_super_population, ancestry_pop as ancestry_population_code,
         diagnosis_date, primary_surgery_date, trial_id, treatment_arm, consented_for_research,
         cast(ingested_at as timestamp) as ingested_at
  from patients),
ordered as (
  select *, lag(ingested_at) over w as prev_ts,
         lag(tumor_type) over w as prev_tumor, lag(stage_at_diagnosis) over w as prev_stage,
         lag(trial_id) over w as prev_trial, lag(treatment_arm) over w as prev_arm
  from p window w as (partition by patient_id order by ingested_at)),
versions as (
  select * from ordered
  where prev_ts is null or tumor_type is distinct from prev_tumor
     or stage_at_diagnosis is distinct from prev_stage or trial_id is distinct from prev_trial
     or treatment_arm is distinct from prev_arm)
select md5(patient_id || '_' || cast(ingested_at as varchar)) as patient_sk, patient_id,
       ingested_at as valid_from,
       lead(ingested_at) over (partition by patient_id order by ingested_at) as valid_to,
       germline_sample_id, tumor_type, stage_at_diagnosis, age_at_diagnosis, sex_at_birth,
       ancestry_super_population, ancestry_population_code, diagnosis_date, primary_surgery_date,
       trial_id, treatment_arm, consented_for_research
from versions
