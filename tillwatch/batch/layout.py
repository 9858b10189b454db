"""Partition bulk writes into loads."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.sizing import ROWS_PER_LOAD


def plan_batch_groups(df: DataFrame, batch_col: str = "batch_id") -> Column | None:
    """Return an expression grouping consecutive batches into loads of about `ROWS_PER_LOAD` rows.

    Corrections rewrite only the affected loads, so large tables get one load per batch, while
    small tables group batches to avoid tiny partitions. Returns `None` if all rows fit in one load.
    """
    row_count, min_batch_id, max_batch_id = df.agg(
        F.count("*"), F.min("batch_id"), F.max("batch_id")
    ).first()
    rows_per_load = ROWS_PER_LOAD.of(df)
    if row_count <= rows_per_load:
        return None
    return F.floor(
        F.col(batch_col)
        / math.ceil((max_batch_id - min_batch_id + 1) * rows_per_load / row_count)
    )
