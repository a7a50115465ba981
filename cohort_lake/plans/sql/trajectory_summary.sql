with t as (select * from (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number, days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests) x),
ts as (select patient_id, min(test_date) filter (where is_positive) as first_positive_date,
              count(*) filter (where is_positive) as positive_test_count,
              count(*) as total_test_count, max(test_date) as last_test_date
       from t group by patient_id),
r as (select patient_id, min(event_date) filter (where event_type = 'recurrence') as first_recurrence_date
      from clinical_events group by patient_id),
ids as (select patient_id from t union select patient_id from clinical_events)
select ids.patient_id, ts.first_positive_date, coalesce(ts.positive_test_count, 0) as positive_test_count,
       coalesce(ts.total_test_count, 0) as total_test_count, ts.last_test_date, r.first_recurrence_date
from ids left join ts using (patient_id) left join r using (patient_id)
