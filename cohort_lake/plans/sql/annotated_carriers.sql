-- from: dim_variant, fct_variant_observation, patient_history, dim_gene
with v as (
  select * from dim_variant
  where gene_symbol in (select gene_symbol from dim_gene where is_cancer_gene)
    and (clinvar_significance ilike '%pathogenic%' or clinvar_significance ilike '%likely_pathogenic%')),
pop as (select distinct pop as population_code, super_pop as super_population from cohort_samples
        where super_pop = 'EUR')
select v.gene_symbol, v.variant_key, v.chromosome, v.position, v.ref_allele, v.alt_allele,
       v.variant_type, v.clinvar_significance, v.clinvar_review_status, pop.super_population,
       count(distinct f.germline_sample_id) as n_carriers, avg(f.variant_allele_freq) as mean_vaf,
       avg(f.read_depth) as mean_depth
from fct_variant_observation f
join v on v.variant_key = f.variant_key
join (select * from patient_history where valid_to is null) c on c.patient_sk = f.patient_sk
join pop on pop.super_population = c.ancestry_super_population
        and pop.population_code = c.ancestry_population_code
group by all
