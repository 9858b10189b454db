"""Expressions for fingerprinting rows and avoiding repeated evaluation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def fingerprint(*columns: str) -> dict[str, Column]:
    """Return a 128-bit hash of `columns`, split across the two `FINGERPRINT_COLUMNS`.

    Nulls are treated as equal. The probability of any collision among a trillion distinct rows
    is about 1 in 10^15.
    """
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return {
        name: F.xxhash64(F.lit(seed), *hash_inputs)
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive `withColumn` expression so Spark cannot inline it in filters or lambdas."""
    return F.explode(F.array(value))
