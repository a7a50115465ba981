select 'genotype_calls' as table_name, count(*) as n_rows, count(distinct chromosome) as n_distinct_first from genotype_calls
union all
select 'vcf_lines' as table_name, count(*) as n_rows, count(distinct source_file) as n_distinct_first from vcf_lines
union all
select 'cohort_samples' as table_name, count(*) as n_rows, count(distinct sample) as n_distinct_first from cohort_samples
union all
select 'gene_spans' as table_name, count(*) as n_rows, count(distinct chromosome) as n_distinct_first from gene_spans
union all
select 'variant_annotations' as table_name, count(*) as n_rows, count(distinct chromosome) as n_distinct_first from variant_annotations
union all
select 'patients' as table_name, count(*) as n_rows, count(distinct patient_id) as n_distinct_first from patients
union all
select 'panel_variants' as table_name, count(*) as n_rows, count(distinct panel_id) as n_distinct_first from panel_variants
union all
select 'mrd_tests' as table_name, count(*) as n_rows, count(distinct test_id) as n_distinct_first from mrd_tests
union all
select 'mrd_detections' as table_name, count(*) as n_rows, count(distinct detection_id) as n_distinct_first from mrd_detections
union all
select 'clinical_events' as table_name, count(*) as n_rows, count(distinct event_id) as n_distinct_first from clinical_events
union all
select 'load_audit' as table_name, count(*) as n_rows, count(distinct load_id) as n_distinct_first from load_audit
