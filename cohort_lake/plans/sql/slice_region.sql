select chromosome, position, ref_allele, alt_allele, sample_id, genotype, load_id
from genotype_calls where chromosome = 'chr22' and position between 17000000 and 18000000
