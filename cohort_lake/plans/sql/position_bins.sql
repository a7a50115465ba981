with p as (select distinct sample_id, chromosome, position from genotype_calls),
b as (select *, min(position) over (partition by sample_id, chromosome) as lo, max(position) over (partition by sample_id, chromosome) as hi from p)
select sample_id, chromosome, position,
  cast(case when hi = lo then 0 else least(greatest(ceil((position - lo) / ((hi - lo) / 16.0)), 1) - 1, 15) end as integer) as bin
from b
