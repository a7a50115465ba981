with p as (select distinct chromosome, cast(position as bigint) as position from genotype_calls)
select p.chromosome, p.position, g.ensembl_id, g.gene_symbol
from p left join gene_spans g on g.chromosome = p.chromosome and p.position between g.start_position and g.end_position
