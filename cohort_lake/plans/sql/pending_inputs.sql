with f as (select distinct source_file, split_part(source_file, '.', 1) as sample_id from vcf_lines)
select source_file, sample_id from f
where sample_id not in (select distinct sample_id from genotype_calls where sample_id is not null)
