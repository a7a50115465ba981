"""Single-sample VCF / gVCF text to bronze call rows, as one distributed Spark job.

Every step is a column expression over the text lines: split the record into
tab fields, explode the ALT list with its position, and look FORMAT keys up in
the SAMPLE field. Nothing iterates records in Python, so all files of a load
parse in parallel (compressed files are one task each, plain text splits).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.functions.columns import classify_variant, sample_id_from_file

NON_REF = "<NON_REF>"
MISSING_GENOTYPE = "./."
VCF_MIN_FIELDS = 10
# Reject reasons of the dead-letter table.
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_POSITION = "bad_position"

CALL_COLUMNS = (
    "source_file", "line_no", "alt_idx", "sample_id", "chromosome", "position", "ref_allele",
    "alt_allele", "variant_type", "genotype", "read_depth", "variant_allele_count",
    "variant_allele_freq", "quality", "filter_status",
)


def _field(i: int) -> Column:
    return F.get(F.col("__f"), i)


def _format_value(keys: Column, values: Column, key: str) -> Column:
    """Value of one FORMAT key in the SAMPLE field; null when the key or value is absent."""
    idx = F.array_position(keys, key).cast("int")
    return F.when(idx > 0, F.get(values, idx - 1))


def _record_reason() -> Column:
    pos = _field(1)
    good_pos = pos.rlike("^[0-9]+$") & (pos.try_cast("bigint") > 0)
    return (F.when(F.size("__f") < VCF_MIN_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
            .when(~F.coalesce(good_pos, F.lit(False)), F.lit(REASON_BAD_POSITION)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with their tab fields and reject reason (null when parsable)."""
    body = lines.filter(~F.col("line").startswith("#"))
    return (body.withColumn("__f", F.split(F.col("line"), "\t", -1))
            .withColumn("reason", _record_reason()))


def vcf_rejects(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records that cannot be parsed, with the reason (the dead-letter rows) and the columns in ``keep``."""
    return (classify_lines(lines).filter(F.col("reason").isNotNull())
            .select("source_file", "line_no", "line", "reason", *keep))


def vcf_lines_to_calls(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per (file, record, real ALT) with ``alt_idx`` in the original ALT list.

    ``keep`` names extra input columns (for example audit columns) to carry along.
    """
    good = classify_lines(lines).filter(F.col("reason").isNull())
    fmt = F.split(_field(8), ":")
    sample = F.split(_field(9), ":")
    rec = good.select(
        "source_file", "line_no", *keep,
        _field(0).alias("chromosome"),
        _field(1).cast("bigint").alias("position"),
        _field(3).alias("ref_allele"),
        F.split(_field(4), ",").alias("__alts"),
        _field(5).try_cast("double").alias("quality"),
        _field(6).alias("__filter"),
        _format_value(fmt, sample, "GT").alias("__gt"),
        _format_value(fmt, sample, "DP").try_cast("int").alias("read_depth"),
        F.split(_format_value(fmt, sample, "AD"), ",").alias("__ad"),
    )
    rows = (rec.select("*", F.posexplode("__alts").alias("alt_idx", "alt_allele"))
            .filter(F.col("alt_allele") != NON_REF))
    count = F.get(F.col("__ad"), F.col("alt_idx") + 1).try_cast("int")
    depth = F.col("read_depth")
    return rows.select(
        "source_file", "line_no", *keep,
        F.col("alt_idx").cast("int").alias("alt_idx"),
        sample_id_from_file("source_file").alias("sample_id"),
        "chromosome", "position", "ref_allele", "alt_allele",
        classify_variant().alias("variant_type"),
        F.coalesce(F.col("__gt"), F.lit(MISSING_GENOTYPE)).alias("genotype"),
        "read_depth",
        count.alias("variant_allele_count"),
        F.when(depth > 0, count.cast("double") / depth).alias("variant_allele_freq"),
        "quality",
        F.when(F.col("__filter").isin(".", ""), F.lit("PASS"))
        .otherwise(F.col("__filter")).alias("filter_status"),
    )


def sample_manifest(lines: DataFrame, *per: str) -> DataFrame:
    """Per file: records, rows written (after ALT split) and rows rejected.

    ``per`` names further columns to group by, such as the delivery; the manifest then also tells
    whether the file is ``readable``, that is, has its ``#CHROM`` line.

    One grouped aggregation over the lines; no explode is needed because the
    written-row count of a record is the size of its filtered ALT list.
    """
    is_record = ~F.col("line").startswith("#")
    f = F.split(F.col("line"), "\t", -1)
    pos = F.get(f, 1)
    good_pos = F.coalesce(pos.rlike("^[0-9]+$") & (pos.try_cast("bigint") > 0), F.lit(False))
    valid = is_record & (F.size(f) >= VCF_MIN_FIELDS) & good_pos
    written = F.size(F.filter(F.split(F.get(f, 4), ","), lambda a: a != NON_REF))
    readable = [F.coalesce(F.bool_or(F.col("line").startswith("#CHROM")), F.lit(False)).alias("readable")] if per else []
    out = lines.groupBy("source_file", *per).agg(
        F.count_if(is_record).alias("records"),
        F.coalesce(F.sum(F.when(valid, written)), F.lit(0)).cast("bigint").alias("rows_written"),
        F.count_if(is_record & ~valid).alias("rows_failed"), *readable)
    return out.select("source_file", sample_id_from_file("source_file").alias("sample_id"), *per,
                      "records", "rows_written", "rows_failed", *(["readable"] if per else []))


def manifest_totals(manifest: DataFrame) -> DataFrame:
    """Run totals of a manifest (one row)."""
    return manifest.agg(F.count(F.lit(1)).alias("files"), F.sum("records").alias("records"),
                        F.sum("rows_written").alias("rows_written"),
                        F.sum("rows_failed").alias("rows_failed"))


def pending_inputs(lines: DataFrame, loaded_calls: DataFrame, force: bool = False) -> DataFrame:
    """Files whose sample has no rows in the call table yet (all files when ``force``)."""
    files = lines.select("source_file").distinct().withColumn(
        "sample_id", sample_id_from_file("source_file"))
    if force:
        return files
    loaded = loaded_calls.select("sample_id").distinct()
    return files.join(loaded, "sample_id", "left_anti").select("source_file", "sample_id")


def glob_filter(patterns: str | Sequence[str]) -> str:
    """One file-name glob matching any of ``patterns`` (``{a,b}`` alternation)."""
    if isinstance(patterns, str):
        return patterns
    pats = list(patterns)
    if not pats:
        raise ValueError("no file-name pattern given")
    return pats[0] if len(pats) == 1 else "{" + ",".join(pats) + "}"


def read_text_lines(spark: SparkSession, paths: str | list[str],
                    glob: str | Sequence[str] | None = None) -> DataFrame:
    """Raw text files as ``(source_file, source_uri, line_no, line)``.

    ``glob`` keeps the files whose name matches a pattern, or any of several
    patterns (for example ``["*.vcf", "*.vcf.gz"]``); the listing itself filters,
    so unmatched files are never opened.

    Line numbers are exact and 1-based per file without funnelling a file
    through one task: each scan split counts its lines, a small window over the
    per-split counts gives every split its starting line, and rows are numbered
    from that offset (the distributed form of zip-with-index).
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob_filter(glob))
    raw = reader.text(paths).select(
        F.col("_metadata.file_path").alias("source_uri"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__mid"),
        F.col("value").alias("line"))
    blocks = raw.groupBy("source_uri", "__block").agg(F.count(F.lit(1)).alias("__n"),
                                                      F.min("__mid").alias("__first"))
    w = Window.partitionBy("source_uri").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    offsets = blocks.select("source_uri", "__block", "__first", "__offset")
    numbered = raw.join(offsets, ["source_uri", "__block"])
    return numbered.select(
        "source_file", "source_uri",
        (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("bigint").alias("line_no"),
        "line")
