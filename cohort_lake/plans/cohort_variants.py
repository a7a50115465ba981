"""Variant reports over a whole cohort: frequencies among all samples, carriers to be told
of a new classification, and genes whose carriers have one tumor type more often.

The call table is cut to the variants in question before any other step, and every
result counts a sample or patient once, whatever the number of its calls.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohort_lake.functions.columns import genotype_alleles, genotype_dosage, ratio, variant_key
from cohort_lake.operators.relational import interval_join, latest_by
from cohort_lake.plans.genomics import OBSERVATION_ORDER, call_observations, calls_of_variants, is_pathogenic
from cohort_lake.plans.staging import current_patients, normalized_annotations
from cohort_lake.plans.warehouse import all_calls
from cohort_lake.sources.bronze import Bronze
from cohort_lake.sources.sinks import written_out


def carries_variant() -> Column:
    """The genotype has an allele other than the reference (0) and a missing one (.)."""
    return F.exists(genotype_alleles(), lambda allele: ~allele.isin("0", "."))


def allele_frequency_missing_as_ref(genotype_calls: DataFrame, cohort_samples: DataFrame) -> DataFrame:
    """Frequency of every variant in every super population, among all sequenced samples.

    A sample without a row for a variant has two reference alleles; one whose genotype has
    no dosage (a missing or a further allele) adds to neither total. A population in which
    nobody has the variant gets a row with frequency 0.
    """
    sheet = cohort_samples.select(F.col("sample").alias("sample_id"), "super_pop")
    sequenced = genotype_calls.select("sample_id").distinct().join(sheet, "sample_id")
    # One entry for each super population, a handful of codes however many samples there are.
    sizes = sequenced.groupBy("super_pop").agg(F.count(F.lit(1)).alias("n_samples")).collect()
    populations = F.array(*[F.struct(F.lit(r["super_pop"]).alias("super_pop"), F.lit(r["n_samples"]).cast("bigint").alias("n_samples"))
                            for r in sizes]).cast("array<struct<super_pop:string,n_samples:bigint>>")
    calls = latest_by(genotype_calls.select("sample_id", variant_key().alias("variant_key"), "genotype", "ingested_at", "load_id"),
                      ["sample_id", "variant_key"], ["ingested_at", "load_id", "genotype"])
    counts = calls.join(sheet, "sample_id").withColumn("dosage", genotype_dosage()).groupBy("variant_key", "super_pop").agg(
        F.coalesce(F.sum("dosage"), F.lit(0)).cast("bigint").alias("copies"), F.count_if(F.col("dosage").isNull()).alias("unclear"))
    # At most one entry for each super population again.
    seen = counts.groupBy("variant_key").agg(F.map_from_entries(F.collect_list(
        F.struct("super_pop", F.struct("copies", "unclear")))).alias("seen"))
    rows = seen.select("variant_key", "seen", F.inline(populations))
    here = F.try_element_at("seen", F.col("super_pop"))
    return rows.select(
        "variant_key", "super_pop", "n_samples", F.coalesce(here["copies"], F.lit(0)).cast("bigint").alias("alt_allele_total"),
        (2 * (F.col("n_samples") - F.coalesce(here["unclear"], F.lit(0)))).cast("bigint").alias("called_allele_total")).withColumn(
        "allele_frequency", ratio("alt_allele_total", "called_allele_total"))


def reclassified_variants(old: DataFrame, new: DataFrame) -> DataFrame:
    """Variants that are pathogenic in exactly one of two annotation releases, with their texts in both."""
    records = normalized_annotations(old).select("variant_key", "clnsig", F.lit(False).alias("is_new")).union(
        normalized_annotations(new).select("variant_key", "clnsig", F.lit(True)))
    told = F.nullif("clnsig", F.lit(""))

    def texts(release: Column) -> Column:
        return F.nullif(F.array_join(F.array_sort(F.collect_set(F.when(release, told))), ", "), F.lit(""))

    def pathogenic(release: Column) -> Column:
        return F.max(F.coalesce(release & is_pathogenic(F.col("clnsig")), F.lit(False)))

    before, after = ~F.col("is_new"), F.col("is_new")
    found = records.groupBy("variant_key").agg(
        pathogenic(before).alias("was"), pathogenic(after).alias("now"),
        texts(before).alias("significance_before"), texts(after).alias("significance_after"))
    return found.where("was <> now").select("variant_key", F.when(F.col("now"), "gained").otherwise("lost").alias("change"),
                                            "significance_before", "significance_after")


def reclassified_carriers(calls: DataFrame, patients: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Patients who carry a variant that has become pathogenic or no longer is.

    Of several calls of a variant in one sample the latest counts. Repeated annotation
    records change nothing.
    """
    changed = written_out(reclassified_variants(old, new), "reclassified")
    latest = latest_by(call_observations(calls_of_variants(calls, changed)).select("sample_id", "variant_key", *OBSERVATION_ORDER),
                       ["sample_id", "variant_key"], OBSERVATION_ORDER)
    people = current_patients(patients).select("patient_id", F.col("germline_sample_id").alias("sample_id"))
    return latest.where(carries_variant()).join(people, "sample_id").join(changed, "variant_key").select(
        "patient_id", "variant_key", "genotype", "change", "significance_before", "significance_after")


@F.pandas_udf(DoubleType())
def chance_of_as_many(carriers: pd.Series, drawn: pd.Series, all_carriers: pd.Series, everyone: pd.Series) -> pd.Series:
    """Chance of at least ``carriers`` carriers among ``drawn`` people, drawn from ``everyone`` without replacement."""

    def ways(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    def tail(k: int, n: int, marked: int, total: int) -> float:
        if k <= max(0, n + marked - total):
            return 1.0
        return min(1.0, math.fsum(math.exp(ways(marked, i) + ways(total - marked, n - i) - ways(total, n))
                                  for i in range(k, min(n, marked) + 1)))

    return pd.Series([tail(*map(int, row)) for row in zip(carriers, drawn, all_carriers, everyone)], dtype="float64")


def gene_tumor_burden(genotype_calls: DataFrame, patients: DataFrame, gene_spans: DataFrame, annotations: DataFrame) -> DataFrame:
    """For each gene and tumor type, whether its patients carry pathogenic variants in the gene more often.

    Only patients with calls count. ``p_value`` is that of Fisher's exact test for more
    carriers than expected; the odds ratio is null where its divisor is 0.
    """
    pathogenic = written_out(normalized_annotations(annotations).where(is_pathogenic(F.col("clnsig"))).select("variant_key").distinct(), "pathogenic")
    carried = calls_of_variants(genotype_calls, pathogenic).where(carries_variant()).select(
        "sample_id", "chromosome", F.col("position").cast("bigint").alias("position")).distinct()
    spans = gene_spans.select("ensembl_id", "chromosome", "start_position", "end_position").distinct()
    in_gene = interval_join(carried, spans, how="inner").select("ensembl_id", "sample_id").distinct()
    people = written_out(current_patients(patients).select("patient_id", "tumor_type", F.col("germline_sample_id").alias("sample_id")).join(
        genotype_calls.select("sample_id").distinct(), "sample_id", "left_semi"), "sequenced_patients")
    carriers = in_gene.join(people, "sample_id").groupBy("ensembl_id", "tumor_type").agg(F.count(F.lit(1)).alias("n"))
    by_gene = carriers.groupBy("ensembl_id").agg(F.sum("n").alias("all_carriers"), F.map_from_entries(
        F.collect_list(F.struct("tumor_type", "n"))).alias("by_type"))
    # One entry for each tumor type, a coded column.
    sizes = {r["tumor_type"]: r["n"] for r in people.groupBy("tumor_type").agg(F.count(F.lit(1)).alias("n")).collect()}
    types = F.array(*[F.struct(F.lit(kind).alias("tumor_type"), F.lit(n).cast("bigint").alias("n_patients")) for kind, n in sizes.items()]).cast(
        "array<struct<tumor_type:string,n_patients:bigint>>")
    rows = by_gene.select("ensembl_id", "all_carriers", "by_type", F.inline(types)).withColumn(
        "n_carriers", F.coalesce(F.try_element_at("by_type", F.col("tumor_type")), F.lit(0)).cast("bigint"))
    everyone = F.lit(sum(sizes.values())).cast("bigint")
    n, size, others, rest = F.col("n_carriers"), F.col("n_patients"), F.col("other_carriers"), F.col("other_patients")
    names = gene_spans.groupBy("ensembl_id").agg(F.min("gene_symbol").alias("gene_symbol"))
    return rows.withColumns({"other_carriers": F.col("all_carriers") - n, "other_patients": everyone - size}).join(names, "ensembl_id").select(
        "ensembl_id", "tumor_type", "gene_symbol", "n_carriers", "n_patients", "other_carriers", "other_patients",
        ratio(n.cast("double") * (rest - others), (size - n).cast("double") * others).alias("odds_ratio"),
        chance_of_as_many(n, size, F.col("all_carriers"), everyone).alias("p_value"))


# Jobs over a bronze root ----------------------------------------------------------------

def allele_frequency_missing_as_ref_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return allele_frequency_missing_as_ref(b.genotype_calls, b.cohort_samples)


def reclassified_carriers_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return reclassified_carriers(all_calls(b), b.patients, b.variant_annotations, b.next_annotations)


def gene_tumor_burden_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return gene_tumor_burden(b.genotype_calls, b.patients, b.gene_spans, b.next_annotations)
