select chromosome, count(*) as n_rows, count(distinct sample_id) as n_samples,
       min(position) as min_position, max(position) as max_position
from genotype_calls group by chromosome
