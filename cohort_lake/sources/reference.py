"""Reference inputs: GFF3 gene annotation and clinical-significance annotation VCF.

Both are text formats parsed line by line with column expressions; INFO and
attribute values are pulled out by anchored regular expressions so a key that
is a prefix of another (``CLNDN`` / ``CLNDNINCL``) never matches the wrong one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GFF3_MIN_FIELDS = 9
GENE_FEATURE = "gene"
# INFO keys of the annotation VCF carried into the bronze table.
ANNOTATION_INFO_KEYS = ("CLNSIG", "CLNDN", "CLNREVSTAT", "GENEINFO")


def _key_pattern(key: str, sep: str) -> str:
    return f"(?:^|{sep}){key}=([^{sep}]*)"


def attribute_value(attrs: Column, key: str, sep: str = ";") -> Column:
    """Value of ``key=value`` in a separated list; null when the key is absent.

    Only the first ``=`` after the key splits, so values may contain ``=``.
    """
    return F.when(attrs.rlike(f"(^|{sep}){key}="),
                  F.regexp_extract(attrs, _key_pattern(key, sep), 1))


def info_value_or_empty(info: Column, key: str) -> Column:
    """Value of an INFO key, or the empty string when the key is absent."""
    return F.regexp_extract(info, _key_pattern(key, ";"), 1)


def gff3_lines_to_genes(lines: DataFrame, feature: str = GENE_FEATURE) -> DataFrame:
    """One gene row per GFF3 line with at least 9 fields and the given feature type.

    ``ensembl_id`` is ``gene_id`` up to its first ``.`` (the version is dropped);
    ``gene_symbol`` and ``biotype`` come from ``gene_name`` / ``gene_type`` and
    are null when absent.
    """
    f = F.split(F.col("line"), "\t", -1)
    rows = (lines.filter(~F.col("line").startswith("#"))
            .select(f.alias("__f"))
            .filter((F.size("__f") >= GFF3_MIN_FIELDS) & (F.get(F.col("__f"), 2) == feature)))
    attrs = F.get(F.col("__f"), 8)
    return rows.select(
        F.get(F.col("__f"), 0).alias("chromosome"),
        F.get(F.col("__f"), 3).try_cast("bigint").alias("start_position"),
        F.get(F.col("__f"), 4).try_cast("bigint").alias("end_position"),
        F.get(F.col("__f"), 6).alias("strand"),
        F.substring_index(attribute_value(attrs, "gene_id"), ".", 1).alias("ensembl_id"),
        attribute_value(attrs, "gene_name").alias("gene_symbol"),
        attribute_value(attrs, "gene_type").alias("biotype"),
    )


def annotation_lines_to_rows(lines: DataFrame,
                             info_keys: Sequence[str] = ANNOTATION_INFO_KEYS) -> DataFrame:
    """One row per (record, ALT) of an annotation VCF with selected INFO values.

    ``rsid`` is the ID column (null for ``.``); every INFO value is the empty
    string when its key is absent. Contig names are kept as written.
    """
    f = F.split(F.col("line"), "\t", -1)
    rec = (lines.filter(~F.col("line").startswith("#"))
           .select(f.alias("__f")).filter(F.size("__f") >= 8))
    info = F.get(F.col("__f"), 7)
    rsid = F.get(F.col("__f"), 2)
    rows = rec.select(
        F.get(F.col("__f"), 0).alias("chromosome"),
        F.get(F.col("__f"), 1).try_cast("bigint").alias("position"),
        F.get(F.col("__f"), 3).alias("ref_allele"),
        F.explode(F.split(F.get(F.col("__f"), 4), ",")).alias("alt_allele"),
        F.when(rsid != ".", rsid).alias("rsid"),
        *[info_value_or_empty(info, k).alias(k.lower()) for k in info_keys],
    )
    return rows
