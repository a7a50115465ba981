with c as (select distinct sample_id from genotype_calls)
select c.sample_id, s.sample is not null as in_sheet, s.pop, s.super_pop
from c left join cohort_samples s on s.sample = c.sample_id
