-- from: patients_now
with people as (select * from patients_now where germline_sample_id in (select sample_id from genotype_calls)),
pathogenic as (
  select distinct case when chromosome like 'chr%' then '' else 'chr' end || chromosome as chromosome, position, ref_allele, alt_allele
  from next_annotations where clnsig ilike '%pathogenic%'),
carriers as (
  select distinct ensembl_id, patient_id, tumor_type
  from genotype_calls c join pathogenic using (chromosome, position, ref_allele, alt_allele)
  join gene_spans g on g.chromosome = c.chromosome and c.position between start_position and end_position
  join people on germline_sample_id = sample_id
  where len(list_filter(string_split_regex(genotype, '[/|]'), lambda a: a not in ('0', '.'))) > 0),
counts as (
  select ensembl_id, t.tumor_type, count(*) filter (where c.tumor_type = t.tumor_type) as k, count(*) as m,
         any_value(t.n) as n, (select count(*) from people) as total
  from carriers c, (select tumor_type, count(*) as n from people group by 1) t group by 1, 2),
chances as (
  select ensembl_id, tumor_type, sum(exp(lgamma(m + 1) - lgamma(i + 1) - lgamma(m - i + 1)
      + lgamma(total - m + 1) - lgamma(n - i + 1) - lgamma(total - m - n + i + 1)
      - lgamma(total + 1) + lgamma(n + 1) + lgamma(total - n + 1))) as p
  from (select *, unnest(range(greatest(k, n + m - total), least(n, m) + 1)) as i from counts) group by 1, 2)
select ensembl_id, tumor_type, (select min(gene_symbol) from gene_spans g where g.ensembl_id = c.ensembl_id) as gene_symbol,
       k as n_carriers, n as n_patients, m - k as other_carriers, total - n as other_patients,
       k * (total - n - m + k) / nullif((n - k) * (m - k), 0) as odds_ratio, p as p_value
from counts c join chances using (ensembl_id, tumor_type)
