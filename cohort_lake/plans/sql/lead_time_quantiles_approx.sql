-- from: timeline_with_consent
-- Nearest-rank quartiles (the value at rank ceil(q * n)); the approximate sketch must
-- return exactly these for groups below 100 patients and stay within 1 % of n in rank above.
with r as (
  select stage_at_diagnosis, mrd_lead_time_days as v,
         row_number() over (partition by stage_at_diagnosis order by mrd_lead_time_days) as rn,
         count(*) over (partition by stage_at_diagnosis) as n
  from timeline_with_consent where mrd_lead_time_days > 0)
select stage_at_diagnosis, max(n) as n_patients,
       max(v) filter (where rn = ceil(0.25 * n)) as q1_lead_time_days,
       max(v) filter (where rn = ceil(0.5 * n)) as median_lead_time_days,
       max(v) filter (where rn = ceil(0.75 * n)) as q3_lead_time_days
from r group by stage_at_diagnosis
