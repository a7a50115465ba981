-- from: patient_history
select patient_id, valid_from, valid_to, tumor_type, stage_at_diagnosis, trial_id, treatment_arm,
       consented_for_research, germline_sample_id
from patient_history
