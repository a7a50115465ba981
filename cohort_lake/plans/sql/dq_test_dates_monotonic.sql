with t as (
  select *, lag(test_date) over (partition by patient_id order by test_sequence_number, test_date, test_id) as previous_test_date
  from (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number, days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests) x)
select test_id, patient_id, test_sequence_number, test_date, previous_test_date
from t where previous_test_date is not null and test_date <= previous_test_date
