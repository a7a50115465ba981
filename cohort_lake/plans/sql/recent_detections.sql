with t as (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number,
                           days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests),
latest as (
  select * from t where patient_id = (select min(patient_id) from t)
  qualify row_number() over (order by test_date desc, test_sequence_number desc, test_id desc) <= 3)
select l.patient_id, l.test_id, l.test_date, l.test_sequence_number, l.is_positive, d.variant_key,
       pv.variant_index, pv.simulated_tumor_vaf, d.vaf_blood, d.is_detected
from latest l
join mrd_detections d on d.test_id = l.test_id
join panel_variants pv on pv.panel_id = l.panel_id and pv.variant_key = d.variant_key
