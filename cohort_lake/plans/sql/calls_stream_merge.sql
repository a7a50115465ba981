-- from: observations
select sample_id, variant_key, genotype, read_depth, variant_allele_count, variant_allele_freq,
       quality, filter_status, load_id, ingested_at
from observations
