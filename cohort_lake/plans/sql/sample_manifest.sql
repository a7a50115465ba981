with b as (select source_file, line, string_split(line, chr(9)) as f, not starts_with(line, '#') as is_record from vcf_lines),
v as (select *, is_record and len(f) >= 10 and regexp_full_match(f[2], '[0-9]+') and coalesce(try_cast(f[2] as bigint) > 0, false) as valid from b)
select source_file, split_part(source_file, '.', 1) as sample_id,
  count(*) filter (where is_record) as records,
  coalesce(sum(case when valid then len(list_filter(string_split(f[5], ','), lambda a: a <> '<NON_REF>')) end), 0) as rows_written,
  count(*) filter (where is_record and not valid) as rows_failed
from v group by source_file
