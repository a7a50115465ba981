with p as (
  select ref_allele, alt_allele,
    case when alt_allele = '*' or starts_with(alt_allele, '<') then 'OTHER'
         when length(ref_allele) = 1 and length(alt_allele) = 1 then 'SNV'
         when length(ref_allele) < length(alt_allele) then 'INSERTION'
         when length(ref_allele) > length(alt_allele) then 'DELETION'
         else 'MNP' end as variant_class,
    variant_type
  from genotype_calls)
select ref_allele, alt_allele, any_value(variant_class) as variant_class,
       bool_and(coalesce(variant_type = variant_class, false)) as agrees_with_stored
from p group by ref_allele, alt_allele
