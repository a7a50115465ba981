with sequenced as (
  select sample as sample_id, super_pop from cohort_samples where sample in (select sample_id from genotype_calls)),
one as (
  select sample_id, super_pop, genotype, chromosome || '_' || position || '_' || ref_allele || '_' || alt_allele as variant_key
  from genotype_calls join sequenced using (sample_id)
  qualify row_number() over (partition by sample_id, variant_key order by ingested_at desc, load_id desc, genotype desc) = 1),
every as (select * from (select distinct variant_key from one), sequenced),
copies as (
  select variant_key, e.super_pop, case when o.sample_id is null or genotype in ('0/0', '0|0') then 0
    when genotype in ('0/1', '0|1', '1/0', '1|0') then 1 when genotype in ('1/1', '1|1') then 2 end as n
  from every e left join one o using (variant_key, sample_id))
select variant_key, super_pop, count(*) as n_samples, coalesce(sum(n), 0) as alt_allele_total, 2 * count(n) as called_allele_total,
       sum(n) / nullif(2 * count(n), 0) as allele_frequency
from copies group by all
