-- from: timeline_with_consent
select stage_at_diagnosis, count(*) as n_patients, avg(mrd_lead_time_days) as avg_lead_time_days,
       cast(quantile_cont(mrd_lead_time_days, 0.5) as double) as median_lead_time_days,
       min(mrd_lead_time_days) as min_lead_time_days, max(mrd_lead_time_days) as max_lead_time_days,
       round(avg(mrd_lead_time_days) / 30.0, 1) as avg_lead_time_months,
       cast(quantile_cont(mrd_lead_time_days, 0.25) as double) as q1_lead_time_days,
       cast(quantile_cont(mrd_lead_time_days, 0.75) as double) as q3_lead_time_days
from timeline_with_consent
where mrd_lead_time_days > 0
group by stage_at_diagnosis
