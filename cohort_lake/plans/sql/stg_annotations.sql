select chromosome || '_' || cast(position as varchar) || '_' || ref_allele || '_' || alt_allele as variant_key,
       chromosome, cast(position as bigint) as position, ref_allele, alt_allele, rsid,
       clnsig as clinvar_significance, clndn as clinvar_disease_names,
       clnrevstat as clinvar_review_status, geneinfo as gene_info
from variant_annotations
