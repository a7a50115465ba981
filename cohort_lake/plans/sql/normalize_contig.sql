with r as (
  select case when starts_with(chromosome, 'chr') then chromosome else 'chr' || chromosome end as chromosome,
         cast(position as bigint) as position, ref_allele, alt_allele, rsid, clnsig
  from variant_annotations)
select chromosome, position, ref_allele, alt_allele,
       chromosome || '_' || cast(position as varchar) || '_' || ref_allele || '_' || alt_allele as variant_key,
       rsid, clnsig
from r
