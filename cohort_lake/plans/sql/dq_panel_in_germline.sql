with pv as (select distinct panel_id, variant_index, patient_id, variant_key from panel_variants),
cur as (select patient_id, germline_sample_id from (select * from patients qualify row_number() over (partition by patient_id order by ingested_at desc, load_id desc) = 1) x),
calls as (select distinct sample_id, chromosome || '_' || cast(position as varchar) || '_' || ref_allele || '_' || alt_allele as variant_key from genotype_calls)
select pv.panel_id, pv.variant_index, pv.patient_id, pv.variant_key
from pv left join cur on pv.patient_id = cur.patient_id
where not exists (select 1 from calls c where c.sample_id = cur.germline_sample_id and c.variant_key = pv.variant_key)
