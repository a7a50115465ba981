select sample as sample_id, pop as population_code, super_pop as super_population,
       lower(gender) as gender, load_id
from cohort_samples
