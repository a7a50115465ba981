with t as (select * from (select distinct test_id, patient_id, panel_id, test_date, test_sequence_number, days_since_surgery, is_positive, mtm_per_ml, load_id from mrd_tests) x),
l as (select unnest([90, 180, 365, 730]) as lm),
c as (
  select t.patient_id, l.lm, t.is_positive,
         row_number() over (partition by t.patient_id, l.lm
                            order by abs(t.days_since_surgery - l.lm), t.days_since_surgery,
                                     case when t.is_positive then 0 else 1 end) as rn
  from t join l on abs(t.days_since_surgery - l.lm) <= 30),
p as (select distinct patient_id from t)
select p.patient_id,
  max(case when c.lm = 90 then c.is_positive end) as mrd_status_d90,
  max(case when c.lm = 180 then c.is_positive end) as mrd_status_d180,
  max(case when c.lm = 365 then c.is_positive end) as mrd_status_d365,
  max(case when c.lm = 730 then c.is_positive end) as mrd_status_d730
from p left join c on p.patient_id = c.patient_id and c.rn = 1
group by p.patient_id
