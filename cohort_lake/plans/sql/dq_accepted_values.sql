select 'genotype_calls' as table_name, 'variant_type' as column_name, variant_type as bad_value, count(*) as n_rows
  from genotype_calls where variant_type not in ('SNV', 'INSERTION', 'DELETION', 'MNP', 'OTHER') group by 3
union all select 'cohort_samples', 'super_pop', super_pop, count(*)
  from cohort_samples where super_pop not in ('AFR', 'AMR', 'EAS', 'EUR', 'SAS') group by 3
union all select 'patients', 'stage_at_diagnosis', stage_at_diagnosis, count(*)
  from patients where stage_at_diagnosis not in ('I', 'II', 'III', 'IV') group by 3
union all select 'clinical_events', 'event_type', event_type, count(*)
  from clinical_events where event_type not in ('diagnosis', 'surgery', 'chemotherapy_start', 'recurrence', 'imaging', 'death') group by 3
union all select 'cohort_samples', 'gender', lower(gender), count(*)
  from cohort_samples where lower(gender) not in ('male', 'female') group by 3
