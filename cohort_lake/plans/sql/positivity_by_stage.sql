select p.stage_at_diagnosis, count(*) as n_tests, count(*) filter (where t.is_positive) as n_positive_tests,
       round(100.0 * count(*) filter (where t.is_positive) / count(*), 1) as pct_positive_tests,
       count(distinct t.patient_id) as n_patients,
       count(distinct t.patient_id) filter (where t.is_positive) as n_patients_ever_positive
from (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number, days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests) t join (select * from patients qualify row_number() over (partition by patient_id order by ingested_at desc, load_id desc) = 1) p on t.patient_id = p.patient_id group by p.stage_at_diagnosis
