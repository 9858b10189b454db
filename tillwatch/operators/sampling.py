"""Deterministic sampling of an exact number of rows."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.rows import FINGERPRINT_COLUMNS, fingerprint
from tillwatch.operators.joins import join_lookup

# Samples up to this size are broadcast (24 bytes per row); larger ones use a shuffle join.
BROADCAST_SAMPLE_ROWS = 1_000_000

_MANTISSA_BITS = 53


def sample_rows(rows: DataFrame, n: int = 20_000, seed: int = 42) -> DataFrame:
    """Sample exactly `n` rows uniformly without replacement, or all rows if there are fewer.

    Each row gets an exponentially distributed sort key derived from its content and the seed.
    The `n` smallest keys are selected, so the result is independent of row order and partitioning.
    Duplicate rows are indistinguishable, so they are counted and their keys generated as order
    statistics: among `c` copies, the gap between the i-th key and the previous one is exponential
    with rate `c - i + 1`. Only fingerprints are shuffled to select the sample.
    """
    row_count = rows.count()
    if row_count <= n:
        return rows
    if n == 0:
        return rows.limit(0)

    key_cols = FINGERPRINT_COLUMNS
    fingerprinted = rows.withColumns(fingerprint(*rows.columns))

    def exponential_gap(rank: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *key_cols, rank), 64 - _MANTISSA_BITS
        )
        return -F.log((bits + 1) / 2.0**_MANTISSA_BITS) / (F.col("count") - rank + 1)

    first_rank = F.lit(1).cast("long")
    duplicate_window = Window.partitionBy(*key_cols).orderBy("copy")
    sample_counts = (
        fingerprinted.groupBy(*key_cols)
        .count()
        .filter(exponential_gap(first_rank) <= _sampling_threshold(n, row_count))
        .withColumn(
            "copy", F.explode(F.sequence(first_rank, F.least("count", F.lit(n))))
        )
        .withColumn(
            "finish", F.sum(exponential_gap(F.col("copy"))).over(duplicate_window)
        )
        .orderBy("finish", *key_cols)
        .limit(n)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("drawn_copies"))
    )
    if n <= BROADCAST_SAMPLE_ROWS:
        sample_counts = F.broadcast(sample_counts)
    return (
        join_lookup(fingerprinted, sample_counts, key_cols, "inner")
        .distinct()
        .withColumn("drawn_copies", F.explode(F.sequence(first_rank, "drawn_copies")))
        .select(*rows.columns)
    )


def _sampling_threshold(n: int, row_count: int) -> float:
    """Return the sort key cutoff expected to retain 2n + 1000 rows, so only those need sorting.

    By the Chernoff bound, the probability of retaining fewer than `n` rows is below e^-125.
    """
    fraction = (2 * n + 1000) / row_count
    return -math.log1p(-fraction) if fraction < 1 else math.inf
