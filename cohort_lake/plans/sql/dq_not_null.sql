with r as (
select 'genotype_calls' as table_name, 'alt_allele' as column_name, count(*) filter (where alt_allele is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'chromosome' as column_name, count(*) filter (where chromosome is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'filter_status' as column_name, count(*) filter (where filter_status is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'genotype' as column_name, count(*) filter (where genotype is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'ingested_at' as column_name, count(*) filter (where ingested_at is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'load_id' as column_name, count(*) filter (where load_id is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'position' as column_name, count(*) filter (where position is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'ref_allele' as column_name, count(*) filter (where ref_allele is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'sample_id' as column_name, count(*) filter (where sample_id is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'source_uri' as column_name, count(*) filter (where source_uri is null) as violations from genotype_calls
union all
select 'genotype_calls' as table_name, 'variant_type' as column_name, count(*) filter (where variant_type is null) as violations from genotype_calls
union all
select 'cohort_samples' as table_name, 'gender' as column_name, count(*) filter (where gender is null) as violations from cohort_samples
union all
select 'cohort_samples' as table_name, 'ingested_at' as column_name, count(*) filter (where ingested_at is null) as violations from cohort_samples
union all
select 'cohort_samples' as table_name, 'load_id' as column_name, count(*) filter (where load_id is null) as violations from cohort_samples
union all
select 'cohort_samples' as table_name, 'pop' as column_name, count(*) filter (where pop is null) as violations from cohort_samples
union all
select 'cohort_samples' as table_name, 'sample' as column_name, count(*) filter (where sample is null) as violations from cohort_samples
union all
select 'cohort_samples' as table_name, 'source_uri' as column_name, count(*) filter (where source_uri is null) as violations from cohort_samples
union all
select 'cohort_samples' as table_name, 'super_pop' as column_name, count(*) filter (where super_pop is null) as violations from cohort_samples
union all
select 'gene_spans' as table_name, 'biotype' as column_name, count(*) filter (where biotype is null) as violations from gene_spans
union all
select 'gene_spans' as table_name, 'chromosome' as column_name, count(*) filter (where chromosome is null) as violations from gene_spans
union all
select 'gene_spans' as table_name, 'end_position' as column_name, count(*) filter (where end_position is null) as violations from gene_spans
union all
select 'gene_spans' as table_name, 'ensembl_id' as column_name, count(*) filter (where ensembl_id is null) as violations from gene_spans
union all
select 'gene_spans' as table_name, 'gene_symbol' as column_name, count(*) filter (where gene_symbol is null) as violations from gene_spans
union all
select 'gene_spans' as table_name, 'ingested_at' as column_name, count(*) filter (where ingested_at is null) as violations from gene_spans
union all
select 'gene_spans' as table_name, 'load_id' as column_name, count(*) filter (where load_id is null) as violations from gene_spans
union all
select 'gene_spans' as table_name, 'source_uri' as column_name, count(*) filter (where source_uri is null) as violations from gene_spans
union all
select 'gene_spans' as table_name, 'start_position' as column_name, count(*) filter (where start_position is null) as violations from gene_spans
union all
select 'gene_spans' as table_name, 'strand' as column_name, count(*) filter (where strand is null) as violations from gene_spans
union all
select 'variant_annotations' as table_name, 'alt_allele' as column_name, count(*) filter (where alt_allele is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'chromosome' as column_name, count(*) filter (where chromosome is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'clndn' as column_name, count(*) filter (where clndn is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'clnrevstat' as column_name, count(*) filter (where clnrevstat is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'clnsig' as column_name, count(*) filter (where clnsig is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'geneinfo' as column_name, count(*) filter (where geneinfo is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'ingested_at' as column_name, count(*) filter (where ingested_at is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'load_id' as column_name, count(*) filter (where load_id is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'position' as column_name, count(*) filter (where position is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'ref_allele' as column_name, count(*) filter (where ref_allele is null) as violations from variant_annotations
union all
select 'variant_annotations' as table_name, 'source_uri' as column_name, count(*) filter (where source_uri is null) as violations from variant_annotations
union all
select 'patients' as table_name, 'age_at_diagnosis' as column_name, count(*) filter (where age_at_diagnosis is null) as violations from patients
union all
select 'patients' as table_name, 'ancestry_pop' as column_name, count(*) filter (where ancestry_pop is null) as violations from patients
union all
select 'patients' as table_name, 'ancestry_super_pop' as column_name, count(*) filter (where ancestry_super_pop is null) as violations from patients
union all
select 'patients' as table_name, 'consented_for_research' as column_name, count(*) filter (where consented_for_research is null) as violations from patients
union all
select 'patients' as table_name, 'diagnosis_date' as column_name, count(*) filter (where diagnosis_date is null) as violations from patients
union all
select 'patients' as table_name, 'germline_sample_id' as column_name, count(*) filter (where germline_sample_id is null) as violations from patients
union all
select 'patients' as table_name, 'ingested_at' as column_name, count(*) filter (where ingested_at is null) as violations from patients
union all
select 'patients' as table_name, 'load_id' as column_name, count(*) filter (where load_id is null) as violations from patients
union all
select 'patients' as table_name, 'patient_id' as column_name, count(*) filter (where patient_id is null) as violations from patients
union all
select 'patients' as table_name, 'primary_surgery_date' as column_name, count(*) filter (where primary_surgery_date is null) as violations from patients
union all
select 'patients' as table_name, 'source_uri' as column_name, count(*) filter (where source_uri is null) as violations from patients
union all
select 'patients' as table_name, 'stage_at_diagnosis' as column_name, count(*) filter (where stage_at_diagnosis is null) as violations from patients
union all
select 'patients' as table_name, 'tumor_type' as column_name, count(*) filter (where tumor_type is null) as violations from patients
union all
select 'panel_variants' as table_name, 'alt_allele' as column_name, count(*) filter (where alt_allele is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'chromosome' as column_name, count(*) filter (where chromosome is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'ingested_at' as column_name, count(*) filter (where ingested_at is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'load_id' as column_name, count(*) filter (where load_id is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'panel_design_date' as column_name, count(*) filter (where panel_design_date is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'panel_id' as column_name, count(*) filter (where panel_id is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'patient_id' as column_name, count(*) filter (where patient_id is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'position' as column_name, count(*) filter (where position is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'ref_allele' as column_name, count(*) filter (where ref_allele is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'simulated_tumor_vaf' as column_name, count(*) filter (where simulated_tumor_vaf is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'source_uri' as column_name, count(*) filter (where source_uri is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'variant_index' as column_name, count(*) filter (where variant_index is null) as violations from panel_variants
union all
select 'panel_variants' as table_name, 'variant_key' as column_name, count(*) filter (where variant_key is null) as violations from panel_variants
union all
select 'mrd_tests' as table_name, 'days_since_surgery' as column_name, count(*) filter (where days_since_surgery is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'ingested_at' as column_name, count(*) filter (where ingested_at is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'is_positive' as column_name, count(*) filter (where is_positive is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'load_id' as column_name, count(*) filter (where load_id is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'mtm_per_ml' as column_name, count(*) filter (where mtm_per_ml is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'panel_id' as column_name, count(*) filter (where panel_id is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'patient_id' as column_name, count(*) filter (where patient_id is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'source_uri' as column_name, count(*) filter (where source_uri is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'test_date' as column_name, count(*) filter (where test_date is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'test_id' as column_name, count(*) filter (where test_id is null) as violations from mrd_tests
union all
select 'mrd_tests' as table_name, 'test_sequence_number' as column_name, count(*) filter (where test_sequence_number is null) as violations from mrd_tests
union all
select 'mrd_detections' as table_name, 'detection_id' as column_name, count(*) filter (where detection_id is null) as violations from mrd_detections
union all
select 'mrd_detections' as table_name, 'ingested_at' as column_name, count(*) filter (where ingested_at is null) as violations from mrd_detections
union all
select 'mrd_detections' as table_name, 'is_detected' as column_name, count(*) filter (where is_detected is null) as violations from mrd_detections
union all
select 'mrd_detections' as table_name, 'load_id' as column_name, count(*) filter (where load_id is null) as violations from mrd_detections
union all
select 'mrd_detections' as table_name, 'patient_id' as column_name, count(*) filter (where patient_id is null) as violations from mrd_detections
union all
select 'mrd_detections' as table_name, 'source_uri' as column_name, count(*) filter (where source_uri is null) as violations from mrd_detections
union all
select 'mrd_detections' as table_name, 'test_id' as column_name, count(*) filter (where test_id is null) as violations from mrd_detections
union all
select 'mrd_detections' as table_name, 'vaf_blood' as column_name, count(*) filter (where vaf_blood is null) as violations from mrd_detections
union all
select 'mrd_detections' as table_name, 'variant_key' as column_name, count(*) filter (where variant_key is null) as violations from mrd_detections
union all
select 'clinical_events' as table_name, 'event_date' as column_name, count(*) filter (where event_date is null) as violations from clinical_events
union all
select 'clinical_events' as table_name, 'event_id' as column_name, count(*) filter (where event_id is null) as violations from clinical_events
union all
select 'clinical_events' as table_name, 'event_type' as column_name, count(*) filter (where event_type is null) as violations from clinical_events
union all
select 'clinical_events' as table_name, 'ingested_at' as column_name, count(*) filter (where ingested_at is null) as violations from clinical_events
union all
select 'clinical_events' as table_name, 'load_id' as column_name, count(*) filter (where load_id is null) as violations from clinical_events
union all
select 'clinical_events' as table_name, 'patient_id' as column_name, count(*) filter (where patient_id is null) as violations from clinical_events
union all
select 'clinical_events' as table_name, 'source_uri' as column_name, count(*) filter (where source_uri is null) as violations from clinical_events)
select table_name, column_name, violations,
       case when violations = 0 then 'pass' else 'fail' end as status
from r
