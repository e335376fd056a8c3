"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give CPU-heavy steps at least one partition per core.

    A large input already has many partitions and is returned unchanged, so
    at scale this adds nothing. A small input stored as one file with a single
    row group is read by one task; its rows are then spread over the cores,
    round-robin or, with ``keys``, by hash of those columns (so that, for
    example, each date of a date-partitioned write stays in one task and one
    file). Column pruning and filters are pushed below the exchange by the
    optimizer, so only the needed columns move.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)
