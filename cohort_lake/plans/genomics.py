"""Genomic layer: annotated variants, variant and gene dimensions, observation fact,
allele frequencies, carrier reports, panel selection and call-table profiling.

The large input is the call table (sample x variant). Every job reduces it
early: distinct variants before the gene and annotation joins, merged
observations keyed by ``(sample, variant)`` before any fan-out, and grouped
aggregates with map-side partial aggregation for the frequency reports.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.functions.columns import (allele_aware_called, allele_aware_dosage,
                                           called_alleles, classify_variant, genotype_alleles,
                                           genotype_dosage, md5_hex, pct, ratio,
                                           right_closed_bin, seeded_hash,
                                           surrogate_key, variant_key, HET_GENOTYPES)
from cohort_lake.operators.relational import (best_row, interval_join, latest_by, latest_n,
                                              lookup_key)
from cohort_lake.plans.clinical import current_dim_patient
from cohort_lake.plans.staging import normalized_annotations
from cohort_lake.sources.bronze import Bronze
from cohort_lake.sources.sinks import publish_guarded, written_out
from cohort_lake.sources.vcf import vcf_lines_to_calls

# Full names of the five continental super populations.
SUPER_POPULATION_NAMES = {
    "AFR": "African",
    "AMR": "Admixed American",
    "EAS": "East Asian",
    "EUR": "European",
    "SAS": "South Asian",
}
DEFAULT_CANCER_GENE_COUNT = 20
DEFAULT_SUPER_POPULATION = "EUR"
# Case-insensitive significance patterns that mark a pathogenic annotation.
PATHOGENIC_PATTERNS = ("%pathogenic%", "%likely_pathogenic%")
# Significance terms that count as pathogenic when matching whole terms only.
PATHOGENIC_TERMS = ("pathogenic", "likely_pathogenic")
DEFAULT_REGION = "chr22:17000000-18000000"
# A published region slice with fewer rows than this is treated as a failed extraction.
MIN_SLICE_ROWS = 1000
# Chromosomes in the order in which they lie on the genome; any others follow by name.
CHROMOSOME_ORDER = (*(f"chr{i}" for i in range(1, 23)), "chrX")
PANEL_SIZE = 16
PANEL_MIN_DEPTH = 20
DEFAULT_SEED = 42
DEFAULT_SUBSET_SIZE = 50
MEGABASE = 1_000_000

OBSERVATION_VALUE_COLUMNS = ("genotype", "read_depth", "variant_allele_count",
                             "variant_allele_freq", "quality", "filter_status")
# Which of several calls of one variant in one sample counts: the largest by these columns.
OBSERVATION_ORDER = ("ingested_at", "load_id", *OBSERVATION_VALUE_COLUMNS)
OBSERVATION_FACT_COLUMNS = ("observation_sk", "germline_sample_id", "variant_key", "variant_sk", "patient_sk",
                            "chromosome", "position", "pos_mb", *OBSERVATION_VALUE_COLUMNS)
# Columns of a call row; any others that a load brings are carried into the fact.
CALL_COLUMNS = ("sample_id", "variant_key", "chromosome", "position", "ref_allele", "alt_allele",
                "variant_type", *OBSERVATION_VALUE_COLUMNS, "load_id", "source_uri", "ingested_at")


# Variants and genes ---------------------------------------------------------------------

def distinct_variants(genotype_calls: DataFrame) -> DataFrame:
    """Distinct call variants with their key.

    The key is a function of the other columns, so it is built after the
    de-duplication: once per variant, and never carried through the shuffle.
    """
    d = genotype_calls.select(
        "chromosome", F.col("position").cast("bigint").alias("position"), "ref_allele",
        "alt_allele", "variant_type").distinct()
    return d.select(variant_key().alias("variant_key"), "chromosome", "position", "ref_allele",
                    "alt_allele", "variant_type")


def genes_for_join(gene_spans: DataFrame) -> DataFrame:
    return gene_spans.select("chromosome", F.col("start_position").cast("bigint").alias("start_position"),
                             F.col("end_position").cast("bigint").alias("end_position"),
                             "gene_symbol", "ensembl_id", "biotype")


ANNOTATED_COLUMNS = (
    "variant_key", "chromosome", "position", "ref_allele", "alt_allele", "variant_type",
    "gene_symbol", "ensembl_id", "biotype", "rsid", "clinvar_significance",
    "clinvar_disease_names", "clinvar_review_status",
)


def significance_records(variant_annotations: DataFrame) -> DataFrame:
    """Annotation records by variant key, under the names of the annotated variants."""
    return normalized_annotations(variant_annotations).select(
        "variant_key", "rsid", F.col("clnsig").alias("clinvar_significance"),
        F.col("clndn").alias("clinvar_disease_names"),
        F.col("clnrevstat").alias("clinvar_review_status"))


def int_variants_annotated(genotype_calls: DataFrame, gene_spans: DataFrame,
                           variant_annotations: DataFrame,
                           annotated_with: F.Column | None = None) -> DataFrame:
    """Distinct variants x every overlapping gene x every matching annotation record.

    ``annotated_with`` (a predicate over the annotation columns) keeps only the
    variants with at least one annotation record satisfying it, before the gene
    and annotation joins; each kept variant still gets all of its rows. A report
    that needs, say, pathogenic variants then never joins the rest of the calls.
    """
    return annotated_rows(distinct_variants(genotype_calls), gene_spans, variant_annotations, annotated_with)


def annotated_rows(v: DataFrame, gene_spans: DataFrame, variant_annotations: DataFrame,
                   annotated_with: F.Column | None = None) -> DataFrame:
    """The rows of :func:`int_variants_annotated` for variants that are distinct already."""
    ann = significance_records(variant_annotations)
    if annotated_with is not None:
        v = v.join(ann.filter(annotated_with).select("variant_key"), "variant_key", "left_semi")
    return annotate_variants(v, genes_for_join(gene_spans), ann)


def annotate_variants(variants: DataFrame, genes: DataFrame, records: DataFrame) -> DataFrame:
    """Variants x genes at their position x annotation records.

    Most rows arise from the genes, which therefore come last: no shuffle carries their rows.
    """
    return interval_join(variants.join(records, "variant_key", "left"), genes, how="left").select(*ANNOTATED_COLUMNS)


GENE_ORDER = ("gene_symbol", "ensembl_id", "biotype")
RECORD_ORDER = ("clinvar_review_status", "rsid", "clinvar_significance", "clinvar_disease_names")


def best_gene_stretches(gene_spans: DataFrame) -> DataFrame:
    """The genome cut where a gene starts or ends, each stretch with the gene that ranks first there.

    Stretches do not overlap, so a position meets one row however many genes contain it.
    """
    genes = genes_for_join(gene_spans)
    cuts = genes.select("chromosome", F.explode(F.array("start_position", F.col("end_position") + 1)).alias("cut")).distinct()
    following = F.lead("cut").over(Window.partitionBy("chromosome").orderBy("cut"))
    stretches = cuts.where("chromosome is not null and cut is not null").withColumn("last", following - 1)
    covered = interval_join(stretches.withColumnRenamed("chromosome", "contig"), genes, contig="contig", point="cut",
                            interval_contig="chromosome", how="inner")
    best = best_row(covered, ["contig", "cut"], [F.col(c).asc_nulls_last() for c in GENE_ORDER])
    return written_out(best.select(F.col("contig").alias("chromosome"), F.col("cut").alias("start_position"),
                                   F.col("last").alias("end_position"), *GENE_ORDER), "gene_stretches")


def best_annotated(variants: DataFrame, gene_spans: DataFrame, variant_annotations: DataFrame) -> DataFrame:
    """The row of each variant that :func:`dim_variant` ranks first among its genes and records.

    A variant has a row for each pair of gene and record, so the best pair is the best
    gene with the best record, and the pairs themselves are never built.
    """
    records = significance_records(variant_annotations).where("variant_key is not null")
    best = best_row(records, ["variant_key"], [F.col("clinvar_significance").isNull(), *[F.col(c).asc_nulls_last() for c in RECORD_ORDER]])
    return annotate_variants(variants, best_gene_stretches(gene_spans), best)


def variants_in_gene_lists(genotype_calls: DataFrame, gene_spans: DataFrame,
                           variant_annotations: DataFrame, gene_lists: DataFrame) -> DataFrame:
    """Annotated variants inside the genes of each named list (``list_name``, ``gene_symbol``).

    Symbols match exactly; one repeated in a list counts once. The genes are cut to the
    lists before the interval join, so variants elsewhere never meet the annotations.
    """
    listed = gene_lists.select("list_name", "gene_symbol").distinct()
    genes = genes_for_join(gene_spans).join(listed, "gene_symbol")
    inside = interval_join(distinct_variants(genotype_calls), genes, how="inner")
    return inside.join(significance_records(variant_annotations), "variant_key", "left").select(
        "list_name", *ANNOTATED_COLUMNS)


def variant_gene_overlap(genotype_calls: DataFrame, gene_spans: DataFrame) -> DataFrame:
    points = genotype_calls.select("chromosome",
                                   F.col("position").cast("bigint").alias("position")).distinct()
    j = interval_join(points, genes_for_join(gene_spans), how="left")
    return j.select("chromosome", "position", "ensembl_id", "gene_symbol")


def dim_variant(int_variants: DataFrame, blank_as_missing: bool = False) -> DataFrame:
    """Best annotated row per variant: gene and significance filled first, then a total order.

    Annotation files write an absent field as an empty string, which by default
    counts as filled; ``blank_as_missing=True`` ranks empty strings with nulls.
    """
    def missing(name: str) -> F.Column:
        c = F.col(name)
        return (c.isNull() | (c == "")) if blank_as_missing else c.isNull()

    order = [missing("gene_symbol").asc(), missing("clinvar_significance").asc(),
             F.col("gene_symbol").asc_nulls_last(), F.col("clinvar_review_status").asc_nulls_last(),
             F.col("ensembl_id").asc_nulls_last(), F.col("rsid").asc_nulls_last(),
             F.col("clinvar_significance").asc_nulls_last(),
             F.col("clinvar_disease_names").asc_nulls_last(), F.col("biotype").asc_nulls_last()]
    b = best_row(int_variants, ["variant_key"], order)
    return b.select(md5_hex("variant_key").alias("variant_sk"), *int_variants.columns)


def cancer_gene_list(gene_spans: DataFrame, n: int = DEFAULT_CANCER_GENE_COUNT) -> DataFrame:
    """Default gene list: the first ``n`` distinct symbols in ascending order (a top-n)."""
    return (gene_spans.select("gene_symbol").filter(F.col("gene_symbol").isNotNull())
            .distinct().orderBy("gene_symbol").limit(n))


def dim_gene(gene_spans: DataFrame, gene_list: Sequence[str] | DataFrame | None = None) -> DataFrame:
    g = gene_spans.select(
        "ensembl_id", "gene_symbol", "chromosome",
        F.col("start_position").cast("bigint").alias("gene_start"),
        F.col("end_position").cast("bigint").alias("gene_end"), "strand", "biotype").distinct()
    if gene_list is None:
        gene_list = cancer_gene_list(gene_spans)
    if isinstance(gene_list, DataFrame):
        # The list is a bounded top-n, so broadcasting it is safe.
        flags = F.broadcast(gene_list.select(F.col("gene_symbol").alias("__sym"),
                                             F.lit(True).alias("__in")).distinct())
        j = g.join(flags, g["gene_symbol"] == flags["__sym"], "left")
        return j.select(*g.columns, F.coalesce(F.col("__in"), F.lit(False)).alias("is_cancer_gene"))
    symbols = list(gene_list)
    return g.withColumn("is_cancer_gene",
                        F.coalesce(F.col("gene_symbol").isin(*symbols), F.lit(False)))


def super_population_name(col: str = "super_pop") -> F.Column:
    expr = None
    for code, name in SUPER_POPULATION_NAMES.items():
        c = F.col(col) == code
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def dim_population(cohort_samples: DataFrame) -> DataFrame:
    d = cohort_samples.select(F.col("pop").alias("population_code"),
                              F.col("super_pop").alias("super_population")).distinct()
    return d.withColumn("super_population_name", super_population_name("super_population"))


# Observations ---------------------------------------------------------------------------

def _extra_columns(calls: DataFrame) -> list[F.Column]:
    return [F.col(f"`{c}`") for c in calls.columns if c not in CALL_COLUMNS]


def merged_observations(genotype_calls: DataFrame) -> DataFrame:
    """One row per (sample, variant): the latest ``ingested_at`` wins, ties to the larger load.

    Few calls repeat, so they go to their samples first and are sorted there once; sorting
    them before the shuffle as well would drop hardly any.
    """
    calls = call_observations(genotype_calls).repartition("sample_id")
    return latest_by(calls, ["sample_id", "variant_key"], ["ingested_at", "load_id"])


def call_observations(genotype_calls: DataFrame) -> DataFrame:
    """Typed calls with their variant key; columns beyond those of a call row are kept as they are."""
    return genotype_calls.select(
        "sample_id", variant_key().alias("variant_key"), "chromosome",
        F.col("position").cast("bigint").alias("position"), "genotype",
        F.col("read_depth").cast("int").alias("read_depth"),
        F.col("variant_allele_count").cast("int").alias("variant_allele_count"),
        F.col("variant_allele_freq").cast("double").alias("variant_allele_freq"),
        F.col("quality").cast("double").alias("quality"), "filter_status", "load_id",
        "ingested_at", *_extra_columns(genotype_calls))


def fct_variant_observation(observations: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Observation fact with hashed keys and the megabase clustering column."""
    return observation_rows(observations, current_dim).drop("ingested_at")


def observation_rows(observations: DataFrame, current_dim: DataFrame) -> DataFrame:
    """Rows of the observation fact with ``ingested_at``, by which later loads are merged.

    ``variant_sk`` equals md5(variant_key), the key of the variant dimension,
    which holds every distinct call variant; computing it directly avoids a join.
    """
    extra = _extra_columns(observations)
    f = observations.withColumnRenamed("sample_id", "germline_sample_id")
    f = lookup_key(f, current_dim, [("germline_sample_id", "germline_sample_id")], "patient_sk")
    return f.withColumns(derived_observation_columns()).select(*OBSERVATION_FACT_COLUMNS, "load_id", "ingested_at", *extra)


def derived_observation_columns() -> dict[str, F.Column]:
    """Columns of the observation fact that follow from its others."""
    return {"observation_sk": surrogate_key("germline_sample_id", "variant_key"),
            "variant_sk": md5_hex("variant_key"), "pos_mb": (F.col("position") / MEGABASE).cast("int")}


def calls_stream_merge_batch(genotype_calls: DataFrame) -> DataFrame:
    return merged_observations(genotype_calls).select(
        "sample_id", "variant_key", *OBSERVATION_VALUE_COLUMNS, "load_id", "ingested_at")


# Allele frequency ----------------------------------------------------------------------

def _population_rows(fact: DataFrame, current_dim: DataFrame, populations: DataFrame) -> DataFrame:
    p = current_dim.select("patient_sk", "ancestry_super_population", "ancestry_population_code")
    j = fact.join(p, "patient_sk")
    return j.join(populations,
                  (j["ancestry_super_population"] == populations["super_population"])
                  & (j["ancestry_population_code"] == populations["population_code"]))


def default_frequency_variant(variants: DataFrame) -> DataFrame:
    """One-row relation: the smallest SNV variant key that carries an rsid."""
    return (variants.filter((F.col("variant_type") == "SNV") & F.col("rsid").isNotNull())
            .agg(F.min("variant_key").alias("variant_key")))


def calls_of_variants(genotype_calls: DataFrame, keys: DataFrame) -> DataFrame:
    """Call rows whose variant key is in ``keys`` (a semi join before any merge).

    Merging is per (sample, variant), so restricting the calls to the wanted
    variants first gives the same merged rows while the merge only touches
    those variants instead of the whole call table.
    """
    k = keys.select(F.col("variant_key").alias("__vk")).distinct()
    return (genotype_calls.join(k, variant_key() == F.col("__vk"), "left_semi"))


def allele_frequency(fact: DataFrame, variants: DataFrame, current_dim: DataFrame,
                     populations: DataFrame, variant: str | None = None) -> DataFrame:
    """Allele frequency of one SNV per super population.

    Without ``variant``, the smallest SNV key with an rsid is chosen as a one-row
    relation and joined in, so nothing is collected to the driver.
    """
    if variant is None:
        rows = fact.join(F.broadcast(default_frequency_variant(variants)), "variant_key", "left_semi")
    else:
        rows = fact.filter(F.col("variant_key") == variant)
    return population_frequency(rows, current_dim, populations)


def population_frequency(rows: DataFrame, current_dim: DataFrame, populations: DataFrame) -> DataFrame:
    """Per (variant, super population) frequency of observation-fact rows."""
    g = (_population_rows(rows, current_dim, populations)
         .withColumn("__dosage", genotype_dosage()).withColumn("__called", called_alleles())
         .filter(F.col("__dosage").isNotNull()))
    out = g.groupBy("variant_key", "super_population").agg(
        F.count_distinct("germline_sample_id").alias("n_samples"),
        F.sum("__dosage").cast("bigint").alias("alt_allele_total"),
        F.sum("__called").cast("bigint").alias("called_allele_total"),
        F.count_if(F.col("__dosage") == 2).alias("homozygous_alt_count"),
        F.count_if(F.col("__dosage") == 1).alias("heterozygous_count"))
    return out.select("variant_key", "super_population", "n_samples", "alt_allele_total",
                      "called_allele_total",
                      ratio("alt_allele_total", "called_allele_total").alias("allele_frequency"),
                      "homozygous_alt_count", "heterozygous_count")


def allele_frequency_all_variants(genotype_calls: DataFrame, cohort_samples: DataFrame) -> DataFrame:
    """Frequency of every variant per super population, among the samples with a row for it.

    Reference-homozygous blocks are dropped at load, so other samples have no row; see
    ``cohort_variants.allele_frequency_missing_as_ref`` for the frequency among all samples.
    """
    obs = merged_observations(genotype_calls).select("sample_id", "variant_key", "genotype")
    s = cohort_samples.select(F.col("sample").alias("sample_id"), "super_pop")
    g = (obs.join(s, "sample_id")
         .withColumn("__dosage", genotype_dosage()).withColumn("__called", called_alleles())
         .filter(F.col("__dosage").isNotNull()))
    out = g.groupBy("variant_key", "super_pop").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum("__dosage").cast("bigint").alias("alt_allele_total"),
        F.sum("__called").cast("bigint").alias("called_allele_total"))
    return out.withColumn("allele_frequency", ratio("alt_allele_total", "called_allele_total"))


def allele_frequency_allele_aware(calls_with_alt_idx: DataFrame, cohort_samples: DataFrame) -> DataFrame:
    """Frequency counting only copies of each row's own ALT (``alt_idx + 1``)."""
    s = cohort_samples.select(F.col("sample").alias("sample_id"), "super_pop")
    g = (calls_with_alt_idx.join(s, "sample_id")
         .withColumn("__dosage", allele_aware_dosage("genotype", F.col("alt_idx") + 1))
         .withColumn("__called", allele_aware_called("genotype")))
    keys = ["chromosome", "position", "ref_allele", "alt_allele", "super_pop"]
    out = g.groupBy(*keys).agg(
        F.count_distinct("sample_id").alias("n_samples"),
        F.sum("__dosage").cast("bigint").alias("alt_allele_total"),
        F.sum("__called").cast("bigint").alias("called_allele_total"))
    return out.withColumn("allele_frequency", ratio("alt_allele_total", "called_allele_total"))


def is_pathogenic(sig: F.Column, exact_terms: bool = False) -> F.Column:
    """Significance text mentions pathogenic (case-insensitive).

    The default pattern match also accepts labels such as
    'Conflicting_classifications_of_pathogenicity'; ``exact_terms=True`` accepts
    only a '/', '|', ',' or ';' separated term equal to 'pathogenic' or
    'likely_pathogenic'.
    """
    if exact_terms:
        terms = F.split(F.lower(sig), "[/|,;]")
        return F.exists(terms, lambda t: t.isin(*PATHOGENIC_TERMS))
    out = None
    for pattern in PATHOGENIC_PATTERNS:
        c = sig.ilike(pattern)
        out = c if out is None else out | c
    return out


def annotated_variants(variants: DataFrame, genes: DataFrame | Sequence[str],
                       exact_terms: bool = False) -> DataFrame:
    """Variants of the gene set whose significance mentions pathogenic (case-insensitive)."""
    v = variants.filter(is_pathogenic(F.col("clinvar_significance"), exact_terms))
    if isinstance(genes, DataFrame):
        return v.join(genes.select("gene_symbol").distinct(), "gene_symbol", "left_semi")
    return v.filter(F.col("gene_symbol").isin(*list(genes)))


def annotated_carriers(fact: DataFrame, variants: DataFrame, current_dim: DataFrame,
                       populations: DataFrame, genes: DataFrame | Sequence[str],
                       super_population: str = DEFAULT_SUPER_POPULATION,
                       exact_terms: bool = False) -> DataFrame:
    """Pathogenic-annotated variants of a gene set carried in one ancestry."""
    v = annotated_variants(variants, genes, exact_terms).select("variant_key", "gene_symbol", F.col("chromosome").alias("v_chromosome"),
                 F.col("position").alias("v_position"), "ref_allele", "alt_allele",
                 "variant_type", "clinvar_significance", "clinvar_review_status")
    pops = populations.filter(F.col("super_population") == super_population)
    rows = _population_rows(fact.join(v, "variant_key"), current_dim, pops)
    out = rows.groupBy("gene_symbol", "variant_key", "v_chromosome", "v_position", "ref_allele",
                       "alt_allele", "variant_type", "clinvar_significance",
                       "clinvar_review_status", "super_population").agg(
        F.count_distinct("germline_sample_id").alias("n_carriers"),
        F.avg("variant_allele_freq").alias("mean_vaf"),
        F.avg("read_depth").alias("mean_depth"))
    return out.select("gene_symbol", "variant_key", F.col("v_chromosome").alias("chromosome"),
                      F.col("v_position").alias("position"), "ref_allele", "alt_allele",
                      "variant_type", "clinvar_significance", "clinvar_review_status",
                      "super_population", "n_carriers", "mean_vaf", "mean_depth")


# Panel selection -----------------------------------------------------------------------

def is_panel_candidate(min_depth: int = PANEL_MIN_DEPTH) -> F.Column:
    return (F.col("genotype").isin(*HET_GENOTYPES) & (F.col("filter_status") == "PASS")
            & (F.col("variant_type") == "SNV") & (F.col("read_depth") >= min_depth))


def genome_places(genotype_calls: DataFrame, wanted: F.Column) -> tuple[DataFrame, DataFrame]:
    """Where each chromosome starts on the genome, and each sample's first and last ``wanted`` call there.

    Chromosomes lie end to end in ``CHROMOSOME_ORDER``, then others by name, each as long as
    its largest position in the calls.
    """
    at = F.col("position").cast("bigint")
    spans = written_out(genotype_calls.groupBy("sample_id", "chromosome").agg(
        F.max(at).alias("length"), F.min(F.when(wanted, at)).alias("first"),
        F.max(F.when(wanted, at)).alias("last")), "spans")
    number = F.array_position(F.array(*[F.lit(c) for c in CHROMOSOME_ORDER]), F.col("chromosome"))
    # One row for each chromosome, however many calls there are.
    before = Window.orderBy(number == 0, number, "chromosome").rowsBetween(Window.unboundedPreceding, -1)
    starts = written_out(spans.groupBy("chromosome").agg(F.max("length").alias("length")).select(
        "chromosome", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("start")), "starts")
    bounds = written_out(spans.where("first is not null").join(starts, "chromosome").groupBy("sample_id").agg(
        F.min(F.col("start") + F.col("first")).alias("lo"), F.max(F.col("start") + F.col("last")).alias("hi")), "bounds")
    return starts, bounds


def select_panel(genotype_calls: DataFrame, n: int = PANEL_SIZE, seed: int = DEFAULT_SEED,
                 min_depth: int = PANEL_MIN_DEPTH) -> DataFrame:
    """Up to ``n`` heterozygous PASS SNVs per sample, spread over ``n`` equal parts of the genome.

    A sample's parts reach from its first to its last candidate. Candidates are ranked
    inside each (sample, part) by a seeded hash; ordering by (rank in part, hash)
    takes one per part before any part gives a second. Spark runs each ranking as a
    partial top-k before the shuffle, so of a sample with a huge number of candidates
    only the best of each part move. Repeated calls share a rank and count once.
    """
    wanted = is_panel_candidate(min_depth)
    starts, bounds = genome_places(genotype_calls, wanted)
    place = F.col("position") + F.col("start")
    c = (genotype_calls.where(wanted).join(starts, "chromosome").join(bounds, "sample_id")
         .select("sample_id", variant_key().alias("variant_key"), "chromosome",
                 F.col("position").cast("bigint").alias("position"),
                 right_closed_bin(place, "lo", "hi", n).alias("__part"))
         .withColumn("__h", seeded_hash(seed, "sample_id", "variant_key")))
    rank = F.dense_rank().over(Window.partitionBy("sample_id", "__part").orderBy("__h", "variant_key"))
    in_part = c.withColumn("__rank", rank).where(F.col("__rank") <= n).distinct()
    picked = latest_n(in_part, ["sample_id"], [F.col("__rank"), F.col("__h"), F.col("variant_key")], n)
    indexed = latest_n(picked, ["sample_id"],
                       [F.col("chromosome"), F.col("position"), F.col("variant_key")], n,
                       rank_col="__idx")
    return indexed.select("sample_id", "variant_key",
                          (F.col("__idx") - 1).cast("int").alias("variant_index"),
                          "chromosome", "position")


def position_bins(genotype_calls: DataFrame, n: int = PANEL_SIZE) -> DataFrame:
    """Equal-width bins between the first and last call of each sample and chromosome."""
    at = F.col("position").cast("bigint")
    bounds = written_out(genotype_calls.groupBy("sample_id", "chromosome").agg(
        F.min(at).alias("lo"), F.max(at).alias("hi")), "bounds")
    return (genotype_calls.join(bounds, ["sample_id", "chromosome"])
            .select("sample_id", "chromosome", at.alias("position"),
                    right_closed_bin("position", "lo", "hi", n).alias("bin")).distinct())


# Call-table profiling -------------------------------------------------------------------

def coverage_by_chromosome(genotype_calls: DataFrame) -> DataFrame:
    return genotype_calls.groupBy("chromosome").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sample_id").alias("n_samples"),
        F.min("position").cast("bigint").alias("min_position"),
        F.max("position").cast("bigint").alias("max_position"))


_REGION = re.compile(r"^([^:]+)(?::(\d+)-(\d+))?$")


def parse_region(region: str) -> tuple[str, int | None, int | None]:
    """``chr`` or ``chr:start-end`` (1-based, inclusive)."""
    m = _REGION.match(region.replace(",", ""))
    if not m:
        raise ValueError(f"bad region {region!r}")
    chrom, start, end = m.group(1), m.group(2), m.group(3)
    return chrom, (int(start) if start else None), (int(end) if end else None)


def slice_region(calls: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Rows of one chromosome or one interval; the predicate reaches the Parquet scan."""
    chrom, start, end = parse_region(region)
    cond = F.col("chromosome") == chrom
    if start is not None:
        cond = cond & F.col("position").between(start, end)
    return calls.filter(cond)


def publish_region_slice(calls: DataFrame, region: str, path: str,
                         min_rows: int = MIN_SLICE_ROWS) -> int:
    """Write the calls of one region to ``path``; returns the rows written.

    Fewer than ``min_rows`` rows (a wrong region, or a contig named ``22``
    instead of ``chr22``) publish nothing and raise ``ValueError``: the slice is
    staged, counted from the written files, and only then moved into place.
    """
    return publish_guarded(slice_region(calls, region), path, min_rows)


def seeded_sample_subset(cohort_samples: DataFrame, n: int = DEFAULT_SUBSET_SIZE,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` distinct samples with the smallest seeded hash: stable, and nested in ``n``."""
    s = cohort_samples.select("sample").filter(F.col("sample").isNotNull()).distinct()
    return (s.withColumn("__h", seeded_hash(seed, "sample"))
            .orderBy("__h", "sample").limit(n).select("sample"))


def sequenced_sheet_samples(cohort_samples: DataFrame, genotype_calls: DataFrame) -> DataFrame:
    called = genotype_calls.select("sample_id").distinct()
    sheet = cohort_samples.select(F.col("sample").alias("sample_id"), "pop", "super_pop",
                                  F.lit(True).alias("__in")).dropDuplicates(["sample_id"])
    j = called.join(sheet, "sample_id", "left")
    return j.select("sample_id", F.coalesce(F.col("__in"), F.lit(False)).alias("in_sheet"),
                    "pop", "super_pop")


def variant_type_counts(genotype_calls: DataFrame) -> DataFrame:
    return (genotype_calls.groupBy("sample_id", "variant_type", "genotype")
            .agg(F.count(F.lit(1)).alias("n_rows")).orderBy(F.col("n_rows").desc()))


def classify_variants(genotype_calls: DataFrame) -> DataFrame:
    pairs = genotype_calls.groupBy("ref_allele", "alt_allele").agg(
        F.min("variant_type").alias("__lo"), F.max("variant_type").alias("__hi"))
    cls = classify_variant()
    return pairs.select("ref_allele", "alt_allele", cls.alias("variant_class"),
                        F.coalesce((F.col("__lo") == F.col("__hi")) & (F.col("__lo") == cls),
                                   F.lit(False)).alias("agrees_with_stored"))


def observation_keys(genotype_calls: DataFrame) -> DataFrame:
    d = genotype_calls.select("sample_id", "chromosome", "position", "ref_allele",
                              "alt_allele").distinct()
    return d.select("sample_id", variant_key().alias("variant_key"),
                    surrogate_key("sample_id", variant_key()).alias("observation_sk"))


def genotype_dosage_table(genotype_calls: DataFrame) -> DataFrame:
    g = genotype_calls.groupBy("genotype").agg(F.count(F.lit(1)).alias("n_rows"))
    return g.select("genotype", "n_rows", genotype_dosage().alias("dosage"),
                    called_alleles().alias("called_alleles"))


def sample_quality_report(genotype_calls: DataFrame) -> DataFrame:
    """Quality figures per sample; samples far from the others are bad or contaminated.

    Share of calls that passed, mean depth, transitions per transversion of SNVs, share of
    calls with a missing allele, and heterozygous per homozygous-alternate calls. Repeated
    rows count once. A ratio is null when its divisor is 0.
    """
    calls = genotype_calls.select("sample_id", "chromosome", "position", "ref_allele", "alt_allele",
                                  "variant_type", "genotype", "filter_status", "read_depth").distinct()
    ref, alt, snv = F.upper("ref_allele"), F.upper("alt_allele"), F.col("variant_type") == "SNV"
    change = snv & ref.isin(*"ACGT") & alt.isin(*"ACGT") & (ref != alt)
    transition = F.concat(ref, alt).isin("AG", "GA", "CT", "TC")
    alleles = genotype_alleles()
    missing = F.array_contains(alleles, ".")
    first, second = F.get(alleles, F.lit(0)), F.get(alleles, F.lit(1))
    n = F.count(F.lit(1))
    return calls.groupBy("sample_id").agg(
        n.alias("n_calls"),
        pct(F.count_if(F.col("filter_status") == "PASS"), n, digits=None).alias("pct_pass"),
        F.avg("read_depth").alias("mean_depth"),
        ratio(F.count_if(change & transition), F.count_if(change & ~transition)).alias("ti_tv"),
        pct(F.count_if(missing), n, digits=None).alias("pct_missing"),
        ratio(F.count_if(~missing & (first != second)),
              F.count_if(~missing & (first == second) & (first != "0"))).alias("het_hom_ratio"))


# Jobs over a bronze root ----------------------------------------------------------------

class GenomicInputs:
    def __init__(self, spark: SparkSession, root: str):
        self.b = Bronze(spark, root)

    def int_variants(self, annotated_with: F.Column | None = None) -> DataFrame:
        return int_variants_annotated(self.b.genotype_calls, self.b.gene_spans,
                                      self.b.variant_annotations, annotated_with)

    def dim_variant(self, annotated_with: F.Column | None = None) -> DataFrame:
        """The variant dimension, or its rows for variants with a matching annotation."""
        variants = distinct_variants(self.b.genotype_calls)
        if annotated_with is not None:
            records = significance_records(self.b.variant_annotations)
            variants = variants.join(records.filter(annotated_with).select("variant_key"), "variant_key", "left_semi")
        return dim_variant(best_annotated(variants, self.b.gene_spans, self.b.variant_annotations))

    def current_dim(self) -> DataFrame:
        return current_dim_patient(self.b.patients)

    def fact(self) -> DataFrame:
        return fct_variant_observation(merged_observations(self.b.genotype_calls),
                                       self.current_dim())


def int_variants_annotated_job(spark: SparkSession, root: str) -> DataFrame:
    return GenomicInputs(spark, root).int_variants()


def variants_in_gene_lists_job(spark: SparkSession, root: str) -> DataFrame:
    """Variants of the first calls and of later loads, in the genes of the caller's lists."""
    b = Bronze(spark, root)
    columns = ["chromosome", "position", "ref_allele", "alt_allele", "variant_type"]
    calls = b.genotype_calls.select(*columns).union(b.call_updates.select(*columns))
    return variants_in_gene_lists(calls, b.gene_spans, b.variant_annotations, b.gene_lists)


def sample_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_quality_report(Bronze(spark, root).genotype_calls)


def variant_gene_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return variant_gene_overlap(b.genotype_calls, b.gene_spans)


def dim_gene_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_gene(Bronze(spark, root).gene_spans)


def dim_population_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_population(Bronze(spark, root).cohort_samples)


def dim_variant_job(spark: SparkSession, root: str) -> DataFrame:
    return GenomicInputs(spark, root).dim_variant()


def fct_variant_observation_job(spark: SparkSession, root: str) -> DataFrame:
    return GenomicInputs(spark, root).fact()


def allele_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    g = GenomicInputs(spark, root)
    # Only SNVs with an rsid on some annotation record can have one on their best row.
    variants = g.dim_variant(F.col("rsid").isNotNull()).filter(F.col("variant_type") == "SNV")
    # The chosen variant is a one-row relation, so broadcasting it is bounded.
    calls = calls_of_variants(g.b.genotype_calls, F.broadcast(default_frequency_variant(variants)))
    # The calls hold only the chosen variant, so the fact needs no second selection.
    fact = fct_variant_observation(merged_observations(calls), g.current_dim())
    return population_frequency(fact, g.current_dim(), dim_population(g.b.cohort_samples))


def allele_frequency_all_variants_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return allele_frequency_all_variants(b.genotype_calls, b.cohort_samples)


def allele_frequency_allele_aware_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return allele_frequency_allele_aware(vcf_lines_to_calls(b.vcf_lines), b.cohort_samples)


def annotated_carriers_report(spark: SparkSession, root: str,
                              genes: DataFrame | Sequence[str] | None = None,
                              super_population: str = DEFAULT_SUPER_POPULATION,
                              exact_terms: bool = False) -> DataFrame:
    """Carrier report over a bronze root for a gene set (default: the cancer genes of dim_gene).

    Calls are cut to the pathogenic variants of the gene set before the
    per-(sample, variant) merge, so the merge never touches the rest of the calls.
    """
    g = GenomicInputs(spark, root)
    if genes is None:
        genes = dim_gene(g.b.gene_spans).filter("is_cancer_gene")
    # A best row can only be pathogenic if some annotation record of the variant is.
    pathogenic = is_pathogenic(F.col("clnsig"), exact_terms)
    variants = g.dim_variant(pathogenic)
    # Calls are cut to the keys of pathogenic annotation records (a superset of the
    # reported variants, so the per-(sample, variant) merge is unchanged). The keys
    # come from the annotation table alone, whose size Spark knows from its files,
    # so the semi-join is broadcast when that is under the threshold, and shuffled
    # on the key otherwise.
    keys = normalized_annotations(g.b.variant_annotations).filter(pathogenic).select("variant_key")
    fact = fct_variant_observation(
        merged_observations(calls_of_variants(g.b.genotype_calls, keys)), g.current_dim())
    return annotated_carriers(fact, variants, g.current_dim(),
                              dim_population(g.b.cohort_samples), genes, super_population,
                              exact_terms)


def annotated_carriers_job(spark: SparkSession, root: str) -> DataFrame:
    return annotated_carriers_report(spark, root)


def select_panel_job(spark: SparkSession, root: str) -> DataFrame:
    return select_panel(Bronze(spark, root).genotype_calls)


def position_bins_job(spark: SparkSession, root: str) -> DataFrame:
    return position_bins(Bronze(spark, root).genotype_calls)


def coverage_by_chromosome_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_by_chromosome(Bronze(spark, root).genotype_calls)


def slice_region_job(spark: SparkSession, root: str) -> DataFrame:
    return slice_region(Bronze(spark, root).genotype_calls).select(
        "chromosome", "position", "ref_allele", "alt_allele", "sample_id", "genotype", "load_id")


def seeded_sample_subset_job(spark: SparkSession, root: str) -> DataFrame:
    return seeded_sample_subset(Bronze(spark, root).cohort_samples)


def sequenced_sheet_samples_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return sequenced_sheet_samples(b.cohort_samples, b.genotype_calls)


def variant_type_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return variant_type_counts(Bronze(spark, root).genotype_calls)


def classify_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_variants(Bronze(spark, root).genotype_calls)


def observation_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return observation_keys(Bronze(spark, root).genotype_calls)


def genotype_dosage_job(spark: SparkSession, root: str) -> DataFrame:
    return genotype_dosage_table(Bronze(spark, root).genotype_calls)
