select patient_id, test_id, test_date, is_positive, cast(recency_rank as integer) as recency_rank from (
  select *, row_number() over (partition by patient_id order by test_date desc, test_sequence_number desc, test_id desc) as recency_rank
  from (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number, days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests) x) where recency_rank <= 3
