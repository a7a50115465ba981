-- from: cohort_extract
select trial_id, treatment_arm, tumor_type, stage_at_diagnosis, count(*) as n_enrolled,
  count(*) filter (where mrd_status_d90) as positive_d90,
  count(*) filter (where not mrd_status_d90) as negative_d90,
  count(*) filter (where mrd_status_d90 is null) as not_evaluable_d90,
  round(100.0 * count(*) filter (where mrd_status_d90) / nullif(count(mrd_status_d90), 0), 1) as pct_positive_d90,
  count(*) filter (where recurrence_within_2yr) as recurred_within_2yr,
  round(100.0 * count(*) filter (where recurrence_within_2yr) / count(*), 1) as pct_recurred_within_2yr,
  cast(quantile_cont(days_to_recurrence, 0.5) filter (where recurrence_within_2yr) as double) as median_days_to_recurrence
from cohort_extract
where trial_id = 'TRX-40017'
group by trial_id, treatment_arm, tumor_type, stage_at_diagnosis
