"""Keeping CPU-heavy row work spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input arrives in too few partitions.

    Large inputs already arrive as many file splits, so this adds no shuffle there. A small
    input held in one or two files (one Parquet row group cannot be split) would otherwise
    score every posting in one or two tasks, so its rows are dealt round-robin first.
    """
    if df.isStreaming:
        return df
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
