-- from: all_calls
select sample_id, variant_key, genotype, read_depth, variant_allele_count, variant_allele_freq,
       quality, filter_status, load_id, ingested_at
from all_calls
qualify row_number() over (
  partition by sample_id, variant_key
  order by ingested_at desc, load_id desc, genotype desc nulls last, read_depth desc nulls last,
           variant_allele_count desc nulls last, variant_allele_freq desc nulls last,
           quality desc nulls last, filter_status desc nulls last) = 1
