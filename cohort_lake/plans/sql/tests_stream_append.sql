select test_id, patient_id, test_date, is_positive, mtm_per_ml, load_id, ingested_at
from mrd_tests
qualify row_number() over (partition by test_id
  order by ingested_at, load_id, patient_id, test_date, is_positive, mtm_per_ml) = 1
