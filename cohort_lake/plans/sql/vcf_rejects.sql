with b as (select source_file, line_no, line, string_split(line, chr(9)) as f from vcf_lines where not starts_with(line, '#'))
select source_file, line_no, line,
  case when len(f) < 10 then 'too_few_fields' else 'bad_position' end as reason
from b
where len(f) < 10 or not regexp_full_match(f[2], '[0-9]+') or try_cast(f[2] as bigint) is null or try_cast(f[2] as bigint) <= 0
