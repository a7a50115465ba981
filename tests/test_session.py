"""Scan and shuffle sizing derived from the input size."""

from __future__ import annotations

from cohort_lake.session import MAX_PARTITIONS, TARGET_PARTITION_BYTES, partitioning_conf


def test_partition_sizing_grows_with_input_and_has_a_floor():
    small = partitioning_conf(10 * 1024 * 1024)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = partitioning_conf(10 * 2**40)
    assert int(big["spark.sql.shuffle.partitions"]) == 10 * 2**40 // TARGET_PARTITION_BYTES
    assert big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == big[
        "spark.sql.shuffle.partitions"]
    assert big["spark.sql.files.maxPartitionBytes"] == str(TARGET_PARTITION_BYTES)
    odd = partitioning_conf(TARGET_PARTITION_BYTES * 10 + 1, min_partitions=1)
    assert odd["spark.sql.shuffle.partitions"] == "11"
    largest = partitioning_conf(100 * 2**40)
    assert int(largest["spark.sql.shuffle.partitions"]) == MAX_PARTITIONS
    assert int(largest["spark.sql.files.maxPartitionBytes"]) * MAX_PARTITIONS >= 100 * 2**40
