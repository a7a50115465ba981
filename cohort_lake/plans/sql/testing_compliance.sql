-- from: timeline_with_consent
select tumor_type, stage_at_diagnosis, count(*) as n_eligible_patients,
  count(*) filter (where total_test_count >= 4) as n_compliant,
  100.0 * count(*) filter (where total_test_count >= 4) / count(*) as pct_compliant,
  round(avg(total_test_count), 1) as avg_tests_per_patient,
  cast(quantile_cont(total_test_count, 0.5) as double) as median_tests_per_patient,
  min(total_test_count) as min_tests, max(total_test_count) as max_tests
from timeline_with_consent
where primary_surgery_date is not null
  and date_diff('day', primary_surgery_date, last_test_date) >= 335
group by tumor_type, stage_at_diagnosis
