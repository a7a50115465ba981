-- from: timeline_with_consent
select tumor_type, stage_at_diagnosis, count(*) as n_patients,
  count(*) filter (where mrd_status_d90) as positive_d90, count(mrd_status_d90) as evaluable_d90,
  round(100.0 * count(*) filter (where mrd_status_d90) / nullif(count(mrd_status_d90), 0), 1) as pct_positive_d90,
  count(*) filter (where mrd_status_d180) as positive_d180, count(mrd_status_d180) as evaluable_d180,
  round(100.0 * count(*) filter (where mrd_status_d180) / nullif(count(mrd_status_d180), 0), 1) as pct_positive_d180,
  count(*) filter (where mrd_status_d365) as positive_d365, count(mrd_status_d365) as evaluable_d365,
  round(100.0 * count(*) filter (where mrd_status_d365) / nullif(count(mrd_status_d365), 0), 1) as pct_positive_d365,
  count(*) filter (where mrd_status_d730) as positive_d730, count(mrd_status_d730) as evaluable_d730,
  round(100.0 * count(*) filter (where mrd_status_d730) / nullif(count(mrd_status_d730), 0), 1) as pct_positive_d730
from timeline_with_consent
group by tumor_type, stage_at_diagnosis
