with known as (select distinct patient_id from patients)
select 'test_without_patient' as kind, patient_id, count(*) as n_rows from mrd_tests where patient_id is not null and patient_id not in (select patient_id from known) group by patient_id
union all select 'event_without_patient', patient_id, count(*) from clinical_events where patient_id is not null and patient_id not in (select patient_id from known) group by patient_id
union all select 'panel_without_patient', patient_id, count(*) from panel_variants where patient_id is not null and patient_id not in (select patient_id from known) group by patient_id
union all select 'patient_without_tests', patient_id, 1 from known where patient_id not in (select patient_id from mrd_tests where patient_id is not null)
union all select 'patient_without_panel', patient_id, 1 from known where patient_id not in (select patient_id from panel_variants where patient_id is not null)
