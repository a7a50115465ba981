-- The latest extract row of each patient.
select patient_id, germline_sample_id, tumor_type from patients
qualify row_number() over (partition by patient_id order by ingested_at desc, load_id desc) = 1
