with r as (
select 'genotype_calls' as table_name, 'variant_allele_freq' as column_name, count(*) filter (where variant_allele_freq < 0 or variant_allele_freq > 1) as violations from genotype_calls
union all select 'genotype_calls' as table_name, 'read_depth' as column_name, count(*) filter (where read_depth < 0) as violations from genotype_calls
union all select 'panel_variants' as table_name, 'simulated_tumor_vaf' as column_name, count(*) filter (where simulated_tumor_vaf < 0 or simulated_tumor_vaf > 1) as violations from panel_variants
union all select 'mrd_tests' as table_name, 'days_since_surgery' as column_name, count(*) filter (where days_since_surgery < 0) as violations from mrd_tests
union all select 'mrd_tests' as table_name, 'mtm_per_ml' as column_name, count(*) filter (where mtm_per_ml < 0) as violations from mrd_tests
union all select 'mrd_detections' as table_name, 'vaf_blood' as column_name, count(*) filter (where vaf_blood < 0 or vaf_blood > 1) as violations from mrd_detections)
select table_name, column_name, violations, case when violations = 0 then 'pass' else 'fail' end as status from r
