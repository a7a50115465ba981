-- from: cohort_extract
select patient_sk_masked, age_at_diagnosis, sex_at_birth, ancestry_super_population, tumor_type,
       stage_at_diagnosis, trial_id, treatment_arm, 16 as baseline_panel_size,
       cast(mrd_status_d90 as integer) as mrd_status_d90_int,
       cast(mrd_status_d180 as integer) as mrd_status_d180_int,
       cast(mrd_status_d365 as integer) as mrd_status_d365_int,
       cast(has_recurred as integer) as event_observed, days_to_recurrence as time_to_event_days,
       recurrence_within_2yr, event_status
from cohort_extract
