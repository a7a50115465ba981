select 'cohort_samples' as table_name, sample as key_value, count(*) as n_rows from cohort_samples where sample is not null group by 2 having count(*) > 1
union all select 'mrd_tests', test_id, count(*) from mrd_tests where test_id is not null group by 2 having count(*) > 1
union all select 'mrd_detections', detection_id, count(*) from mrd_detections where detection_id is not null group by 2 having count(*) > 1
union all select 'clinical_events', event_id, count(*) from clinical_events where event_id is not null group by 2 having count(*) > 1
union all select 'load_audit', load_id, count(*) from load_audit where load_id is not null group by 2 having count(*) > 1
