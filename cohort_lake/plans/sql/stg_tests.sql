select * from (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number, days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests) t
