-- Research extract over a type-2 history that also tracks consent, so the current
-- version carries the latest consent value.
with tl as (
with p as (
  select distinct patient_id, germline_sample_id, tumor_type, stage_at_diagnosis,
         cast(age_at_diagnosis as integer) as age_at_diagnosis, sex_at_birth,
         ancestry_super_pop as ancestry_super_population, diagnosis_date, primary_surgery_date,
         trial_id, treatment_arm, consented_for_research, cast(ingested_at as timestamp) as ingested_at
  from patients),
ordered as (
  select *, lag(ingested_at) over w as prev_ts,
         lag(tumor_type) over w as prev_tumor, lag(stage_at_diagnosis) over w as prev_stage,
         lag(trial_id) over w as prev_trial, lag(treatment_arm) over w as prev_arm,
         lag(consented_for_research) over w as prev_consent
  from p window w as (partition by patient_id order by ingested_at)),
versions as (
  select * from ordered
  where prev_ts is null or tumor_type is distinct from prev_tumor
     or stage_at_diagnosis is distinct from prev_stage or trial_id is distinct from prev_trial
     or treatment_arm is distinct from prev_arm
     or consented_for_research is distinct from prev_consent),
cur as (
  select md5(patient_id || '_' || cast(ingested_at as varchar)) as patient_sk, *
  from versions
  qualify lead(ingested_at) over (partition by patient_id order by ingested_at) is null),
t as (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number,
                      days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests),
s as (
  select patient_id,
         min(test_date) filter (where is_positive) as first_positive_date,
         count(*) filter (where is_positive) as positive_test_count,
         count(*) as total_test_count, max(test_date) as last_test_date,
         bool_or(is_positive) filter (where days_since_surgery between 60 and 120) as mrd_status_d90,
         bool_or(is_positive) filter (where days_since_surgery between 150 and 210) as mrd_status_d180,
         bool_or(is_positive) filter (where days_since_surgery between 335 and 395) as mrd_status_d365,
         bool_or(is_positive) filter (where days_since_surgery between 700 and 760) as mrd_status_d730
  from t group by patient_id),
r as (
  select patient_id, min(event_date) filter (where event_type = 'recurrence') as first_recurrence_date
  from clinical_events group by patient_id)
select c.patient_sk, c.patient_id, c.tumor_type, c.stage_at_diagnosis, c.age_at_diagnosis,
       c.sex_at_birth, c.ancestry_super_population, c.diagnosis_date, c.primary_surgery_date,
       c.trial_id, c.treatment_arm, s.first_positive_date, s.positive_test_count,
       s.total_test_count, s.last_test_date, s.mrd_status_d90, s.mrd_status_d180,
       s.mrd_status_d365, s.mrd_status_d730, r.first_recurrence_date,
       r.first_recurrence_date is not null as has_recurred,
       date_diff('day', c.primary_surgery_date, r.first_recurrence_date) as days_to_recurrence,
       date_diff('day', s.first_positive_date, r.first_recurrence_date) as mrd_lead_time_days,
       c.consented_for_research, c.germline_sample_id
from cur c left join s using (patient_id) left join r using (patient_id)
)
select md5(patient_sk) as patient_sk_masked, tumor_type, stage_at_diagnosis, has_recurred,
       days_to_recurrence, case when has_recurred then 'event' else 'censored' end as event_status
from tl where consented_for_research
