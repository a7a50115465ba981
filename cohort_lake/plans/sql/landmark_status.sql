select patient_id,
  bool_or(is_positive) filter (where days_since_surgery between 60 and 120) as mrd_status_d90,
  bool_or(is_positive) filter (where days_since_surgery between 150 and 210) as mrd_status_d180,
  bool_or(is_positive) filter (where days_since_surgery between 335 and 395) as mrd_status_d365,
  bool_or(is_positive) filter (where days_since_surgery between 700 and 760) as mrd_status_d730
from (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number, days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests) t group by patient_id
