-- from: calls_stream_merge_bucketed, patients_now
with records as (
  select *, case when chromosome like 'chr%' then '' else 'chr' end || chromosome || '_' || position || '_' || ref_allele || '_' || alt_allele as variant_key
  from (select *, false as is_new from variant_annotations union all by name select *, true as is_new from next_annotations)),
releases as (
  select variant_key, coalesce(bool_or(clnsig ilike '%pathogenic%') filter (where not is_new), false) as was,
         coalesce(bool_or(clnsig ilike '%pathogenic%') filter (where is_new), false) as now,
         string_agg(distinct clnsig, ', ' order by clnsig) filter (where not is_new and clnsig <> '') as significance_before,
         string_agg(distinct clnsig, ', ' order by clnsig) filter (where is_new and clnsig <> '') as significance_after
  from records group by variant_key)
select patient_id, variant_key, genotype, if(now, 'gained', 'lost') as change, significance_before, significance_after
from releases join calls_stream_merge_bucketed using (variant_key) join patients_now on germline_sample_id = sample_id
where was <> now and len(list_filter(string_split_regex(genotype, '[/|]'), lambda a: a not in ('0', '.'))) > 0
