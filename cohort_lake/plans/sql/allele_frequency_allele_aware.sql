-- from: vcf_to_bronze_calls
with g as (
  select c.chromosome, c.position, c.ref_allele, c.alt_allele, s.super_pop, c.sample_id,
         regexp_split_to_array(c.genotype, '[/|]') as alleles, cast(c.alt_idx + 1 as varchar) as code
  from vcf_to_bronze_calls c join cohort_samples s on s.sample = c.sample_id),
d as (
  select *, len([x for x in alleles if x = code]) as dosage,
         case when list_contains(alleles, '.') then 0 else 2 end as called
  from g)
select chromosome, position, ref_allele, alt_allele, super_pop,
       count(distinct sample_id) as n_samples, sum(dosage) as alt_allele_total,
       sum(called) as called_allele_total, sum(dosage) / nullif(sum(called), 0) as allele_frequency
from d
group by chromosome, position, ref_allele, alt_allele, super_pop
