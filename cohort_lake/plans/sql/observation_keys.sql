with d as (select distinct sample_id, chromosome, position, ref_allele, alt_allele from genotype_calls),
k as (select sample_id, chromosome || '_' || cast(position as varchar) || '_' || ref_allele || '_' || alt_allele as variant_key from d)
select sample_id, variant_key,
       md5(coalesce(sample_id, '_NULL_') || '_' || coalesce(variant_key, '_NULL_')) as observation_sk
from k
