select sample_id,
       chromosome || '_' || cast(position as varchar) || '_' || ref_allele || '_' || alt_allele as variant_key,
       chromosome, cast(position as bigint) as position, ref_allele, alt_allele, variant_type, genotype,
       cast(read_depth as integer) as read_depth, cast(variant_allele_count as integer) as variant_allele_count,
       cast(variant_allele_freq as double) as variant_allele_freq, cast(quality as double) as quality,
       filter_status, load_id
from genotype_calls
