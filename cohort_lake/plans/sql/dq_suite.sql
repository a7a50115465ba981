-- from: dq_not_null, dq_accepted_range, dq_unique, dq_accepted_values, dq_relationships, dq_positive_before_surgery, dq_panel_in_germline, dq_test_dates_monotonic, dq_panel_size
-- One row per check: row checks list every rule (with zeros), key checks are summed per
-- table, singular checks count their failing rows.
with key_checks(check_name) as (
  values ('unique:cohort_samples'), ('unique:mrd_tests'), ('unique:mrd_detections'),
         ('unique:clinical_events'), ('unique:load_audit'),
         ('accepted_values:genotype_calls'), ('accepted_values:cohort_samples'),
         ('accepted_values:patients'), ('accepted_values:clinical_events'),
         ('relationships:mrd_tests'), ('relationships:mrd_detections'),
         ('relationships:panel_variants'), ('relationships:clinical_events'),
         ('relationships:patients'),
         ('dq_positive_before_surgery'), ('dq_panel_in_germline'), ('dq_test_dates_monotonic'),
         ('dq_panel_size')),
found as (
  select 'unique:' || table_name as check_name, sum(n_rows) as violations
  from dq_unique group by table_name
  union all
  select 'accepted_values:' || table_name, sum(n_rows) from dq_accepted_values group by table_name
  union all
  select 'relationships:' || split_part(rule, '.', 1), sum(n_rows) from dq_relationships
  group by split_part(rule, '.', 1)
  union all select 'dq_positive_before_surgery', count(*) from dq_positive_before_surgery
  union all select 'dq_panel_in_germline', count(*) from dq_panel_in_germline
  union all select 'dq_test_dates_monotonic', count(*) from dq_test_dates_monotonic
  union all select 'dq_panel_size', count(*) from dq_panel_size),
all_checks as (
  select 'not_null:' || table_name || '.' || column_name as check_name, violations from dq_not_null
  union all
  select 'accepted_range:' || table_name || '.' || column_name, violations from dq_accepted_range
  union all
  select k.check_name, coalesce(f.violations, 0) from key_checks k left join found f using (check_name))
select check_name, cast(violations as bigint) as violations,
       case when violations = 0 then 'pass' else 'fail' end as status
from all_checks
