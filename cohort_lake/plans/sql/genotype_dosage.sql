select genotype, count(*) as n_rows,
  cast(case when genotype in ('0/0', '0|0') then 0
            when genotype in ('0/1', '0|1', '1/0', '1|0') then 1
            when genotype in ('1/1', '1|1') then 2 end as integer) as dosage,
  cast(case when genotype in ('./.', '.|.') then 0 else 2 end as integer) as called_alleles
from genotype_calls group by genotype
