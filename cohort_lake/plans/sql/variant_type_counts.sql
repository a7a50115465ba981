select sample_id, variant_type, genotype, count(*) as n_rows
from genotype_calls group by sample_id, variant_type, genotype
