-- Call rows merged to one per (sample, variant): latest ingested_at, ties to the larger
-- load_id, then the remaining columns as a total order.
with k as (
  select *, chromosome || '_' || cast(position as varchar) || '_' || ref_allele || '_' || alt_allele as variant_key
  from genotype_calls)
select sample_id, variant_key, chromosome, cast(position as bigint) as position, genotype,
       cast(read_depth as integer) as read_depth,
       cast(variant_allele_count as integer) as variant_allele_count,
       cast(variant_allele_freq as double) as variant_allele_freq,
       cast(quality as double) as quality, filter_status, load_id, ingested_at
from k qualify row_number() over (partition by sample_id, variant_key
  order by ingested_at desc nulls last, load_id desc nulls last, chromosome, position, genotype,
           read_depth nulls last, variant_allele_count nulls last, variant_allele_freq nulls last,
           quality nulls last, filter_status) = 1
