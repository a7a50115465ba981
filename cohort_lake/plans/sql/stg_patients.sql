select patient_id, germline_sample_id, tumor_type, stage_at_diagnosis,
       cast(age_at_diagnosis as integer) as age_at_diagnosis, sex_at_birth,
       ancestry_super_pop as ancestry_super_population, ancestry_pop as ancestry_population_code,
       diagnosis_date, primary_surgery_date, trial_id, treatment_arm, consented_for_research
from (select * from patients qualify row_number() over (partition by patient_id order by ingested_at desc, load_id desc) = 1) p
