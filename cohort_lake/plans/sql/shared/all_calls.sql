-- Calls of all loads with their variant key.
select *, chromosome || '_' || position || '_' || ref_allele || '_' || alt_allele as variant_key
from (select * from genotype_calls union all by name select * from call_updates)
