select 'mrd_tests.patient_id -> patients.patient_id' as rule, patient_id as orphan_value, count(*) as n_rows
  from mrd_tests where patient_id is not null and patient_id not in (select patient_id from patients where patient_id is not null) group by 2
union all select 'mrd_detections.test_id -> mrd_tests.test_id' as rule, test_id as orphan_value, count(*) as n_rows
  from mrd_detections where test_id is not null and test_id not in (select test_id from mrd_tests where test_id is not null) group by 2
union all select 'panel_variants.patient_id -> patients.patient_id' as rule, patient_id as orphan_value, count(*) as n_rows
  from panel_variants where patient_id is not null and patient_id not in (select patient_id from patients where patient_id is not null) group by 2
union all select 'clinical_events.patient_id -> patients.patient_id' as rule, patient_id as orphan_value, count(*) as n_rows
  from clinical_events where patient_id is not null and patient_id not in (select patient_id from patients where patient_id is not null) group by 2
union all select 'mrd_tests.panel_id -> panel_variants.panel_id' as rule, panel_id as orphan_value, count(*) as n_rows
  from mrd_tests where panel_id is not null and panel_id not in (select panel_id from panel_variants where panel_id is not null) group by 2
union all select 'patients.germline_sample_id -> cohort_samples.sample' as rule, germline_sample_id as orphan_value, count(*) as n_rows
  from patients where germline_sample_id is not null and germline_sample_id not in (select sample from cohort_samples where sample is not null) group by 2
