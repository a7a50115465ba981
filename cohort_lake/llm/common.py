"""Word splitting and intermediate tables shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.session import new_run_dir, setting

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[ \\t-\\r]+"

# Spark setting that deletes a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows that a Python worker gets at once; fewer than the default keep long texts from filling its memory.
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def split_words(text: Column) -> Column:
    """Words between ASCII blanks, in order; no words for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage with files that outlive any executor, and keeps costly columns
    from being computed again by every later use. The shuffles it took are deleted.
    """
    path = new_run_dir(df.sparkSession, name)
    with setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
