select t.test_id, t.patient_id, t.test_date, p.primary_surgery_date
from (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number, days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests) t join (select * from patients qualify row_number() over (partition by patient_id order by ingested_at desc, load_id desc) = 1) p on t.patient_id = p.patient_id
where t.is_positive and t.test_date < p.primary_surgery_date
