select * from genotype_calls
where load_id not in (select load_id from load_audit where status = 'failed')
