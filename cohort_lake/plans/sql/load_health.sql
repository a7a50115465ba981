with st as (select * from load_audit),
ps as (select source_table, status, count(*) as n_loads, sum(rows_loaded) as rows_reported from st group by 1, 2),
c as (select 'raw_calls' as source_table, load_id, count(*) as n from genotype_calls group by load_id
      union all select 'raw_patients', load_id, count(*) from patients group by load_id
      union all select 'raw_mrd_tests', load_id, count(*) from mrd_tests group by load_id),
pr as (select st.source_table, st.status, sum(c.n) as present from st join c on c.load_id = st.load_id and c.source_table = st.source_table group by 1, 2)
select ps.source_table, ps.status, ps.n_loads, ps.rows_reported,
       case when ps.source_table in ('raw_calls', 'raw_patients', 'raw_mrd_tests') then coalesce(pr.present, 0) end as rows_present
from ps left join pr on ps.source_table = pr.source_table and ps.status = pr.status
