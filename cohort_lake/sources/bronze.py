"""Bronze table access: one Parquet dataset per table below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.session import setting

# Bronze tables of the warehouse, in load order.
BRONZE_TABLES = (
    "genotype_calls", "vcf_lines", "cohort_samples", "gene_spans", "variant_annotations",
    "patients", "panel_variants", "mrd_tests", "mrd_detections", "clinical_events", "load_audit",
)

# Audit columns every bronze table except the raw lines and the audit log ends with.
AUDIT_COLUMNS = ("load_id", "source_uri", "ingested_at")


def table_path(root: str, name: str) -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one bronze table; Catalyst prunes columns and pushes filters into the scan.

    A table folder written with ``partitionBy`` (``sample_id=<id>/...`` below it,
    at any depth) is discovered as a Hive-partitioned dataset: the partition
    columns come back as columns and filters on them prune whole folders. They
    are read as text, so an id such as ``0012`` keeps its zeros.
    """
    with setting(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        return spark.read.parquet(table_path(root, name))


def read_sample_calls(spark: SparkSession, root: str, sample_id: str,
                      table: str = "genotype_calls") -> DataFrame:
    """The call rows of one sample.

    On a table partitioned by ``sample_id`` the filter prunes the scan to that
    sample's folder (a ``PartitionFilters`` entry in the plan); on an unpartitioned
    table it is pushed into the Parquet reader as a row-group filter.
    """
    return read_table(spark, root, table).filter(F.col("sample_id") == sample_id)


class Bronze:
    """Lazy accessor for the bronze tables under one root (``bronze.mrd_tests``).

    Each table is opened once per accessor: a job that uses a table in several
    branches lists its files and reads its footers once, and Spark still
    re-scans it per branch (or reuses the exchange) as the plan requires.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]
