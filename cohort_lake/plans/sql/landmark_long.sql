-- from: timeline_with_consent
select patient_id, landmark_days, mrd_status, tumor_type, stage_at_diagnosis
from (
  select patient_id, tumor_type, stage_at_diagnosis,
         unnest([90, 180, 365, 730]) as landmark_days,
         unnest([mrd_status_d90, mrd_status_d180, mrd_status_d365, mrd_status_d730]) as mrd_status
  from timeline_with_consent)
