"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_small(df: DataFrame) -> DataFrame:
    """Spread an input over every core before CPU-heavy per-row work.

    A small table stored as one row group scans as a single task. When the
    input has fewer partitions than the cluster has cores it is repartitioned
    round-robin; a large input, which already scans as many tasks, is left as
    it is and costs no shuffle. A stream is always repartitioned: how its
    micro-batches will scan isn't known yet, and few files mean few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(cores)
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def spread_batch(df: DataFrame) -> DataFrame:
    """Spread a micro-batch over every core, however few files it came in.

    A file is scanned in splits, but a block of its rows is read by one task. The
    scan of a few large files may thus have many tasks of which few get rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, df.rdd.getNumPartitions()))
