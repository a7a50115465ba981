with k as (select patient_id, count(*) as k from (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number, days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests) t group by patient_id)
select count(*) as n_patients, avg(k) as mean_k, stddev_samp(k) as stddev_k, min(k) as min_k,
       quantile_cont(k, 0.25) as q1_k, quantile_cont(k, 0.5) as median_k, quantile_cont(k, 0.75) as q3_k, max(k) as max_k
from k
