-- Single-sample call records to one row per real ALT allele (records that are
-- rejects, with too few fields or a bad position, give no rows).
with r as (
  select source_file, line_no, string_split(line, chr(9)) as f
  from vcf_lines
  where not starts_with(line, '#')),
ok as (
  select * from r
  where len(f) >= 10 and regexp_full_match(f[2], '[0-9]+')
    and try_cast(f[2] as bigint) is not null and try_cast(f[2] as bigint) > 0),
alts as (
  select source_file, line_no, f, string_split(f[5], ',') as alt_list,
         unnest(range(len(string_split(f[5], ',')))) as alt_idx
  from ok),
b as (
  select source_file, line_no, alt_idx, split_part(source_file, '.', 1) as sample_id,
         f[1] as chromosome, cast(f[2] as bigint) as position, f[4] as ref_allele,
         alt_list[alt_idx + 1] as alt_allele, f[6] as qual, f[7] as filt,
         string_split(f[9], ':') as fmt, string_split(f[10], ':') as smp
  from alts),
c as (
  select *, try_cast(smp[list_position(fmt, 'DP')] as integer) as dp,
         try_cast(string_split(smp[list_position(fmt, 'AD')], ',')[alt_idx + 2] as integer) as ad
  from b where alt_allele <> '<NON_REF>')
select source_file, line_no, alt_idx, sample_id, chromosome, position, ref_allele, alt_allele,
       case when alt_allele = '*' or starts_with(alt_allele, '<') then 'OTHER'
            when length(ref_allele) = 1 and length(alt_allele) = 1 then 'SNV'
            when length(ref_allele) < length(alt_allele) then 'INSERTION'
            when length(ref_allele) > length(alt_allele) then 'DELETION'
            else 'MNP' end as variant_type,
       coalesce(smp[list_position(fmt, 'GT')], './.') as genotype,
       dp as read_depth, ad as variant_allele_count,
       case when dp is not null and dp <> 0 and ad is not null then ad / dp end as variant_allele_freq,
       try_cast(case when qual = '.' then null else qual end as double) as quality,
       case when filt is null or filt in ('.', '') then 'PASS' else filt end as filter_status
from c
