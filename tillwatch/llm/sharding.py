"""Sharding by consistent hashing with bounded loads, using only built-in Spark functions.

Based on Mirrokni et al., "Consistent Hashing with Bounded Loads". Each shard has many virtual nodes
on a hash ring. A row is assigned to the first node clockwise from its key's hash whose shard is not
full. Adding rows or shards moves neither nodes nor keys, so most rows keep their shard.

Rows are assigned in rounds. Each pending row is routed to the next shard with spare capacity, and
rows that overflow it are retried in the next round. A round fills about half of the available
shards, and only the first round processes all rows.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.llm.ordering import add_prefix_sum
from tillwatch.llm.tables import pack_row_struct, materialize, workspace

_RING_BITS = 62
_SLOT_SORT_COLUMNS = ("turn", "doc_id", "number")


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    seed: int = 0,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's contiguous zero-based index in its shard.

    Shard row counts differ by at most one. Rows with the same `key`, including null, stay adjacent
    and ordered by `doc_id` unless their shard reaches capacity, so a hot key spills over instead
    of skewing a shard. Duplicate rows each get their own slot.

    `slack` trades balance for stability: with 0.1 a shard may hold 10% more than the mean, rounded
    up, so fewer rows overflow and fewer are reassigned when rows or shards are added.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "Expected at least one shard and virtual node, and no negative slack."
        )
    indexed_df = materialize(
        df.select(
            pack_row_struct(df, "shard", "slot"),
            _hash_to_ring(F.col(key), F.lit(seed)).alias("position"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    row_count = indexed_df.count()
    total_capacity = row_count + math.ceil(row_count * slack)
    capacities = [
        total_capacity // num_shards + (shard < total_capacity % num_shards)
        for shard in range(num_shards)
    ]
    loads, round_assignments = [0] * num_shards, []
    sort_key = F.xxhash64("position").alias("turn")
    pending_df = indexed_df.select(sort_key, "row.doc_id", "number", "position")
    with workspace(df.sparkSession) as materializer:
        while not round_assignments or sum(loads) < row_count:
            available_shards = [
                shard for shard in range(num_shards) if loads[shard] < capacities[shard]
            ]
            routed_df = _lookup_ring_shard(
                pending_df, available_shards, virtual_nodes, seed
            )
            ranked_df = materializer(
                add_prefix_sum(
                    routed_df, ["shard"], _SLOT_SORT_COLUMNS, F.lit(1), materializer
                )
                .withColumn(
                    "slot", F.col("before") + _array_literal(loads)[F.col("shard")]
                )
                .withColumn(
                    "fits", F.col("slot") < _array_literal(capacities)[F.col("shard")]
                )
            )
            round_assignments.append(
                ranked_df.filter("fits").select("number", "shard", "slot")
            )
            pending_df = ranked_df.filter(~F.col("fits")).select(*pending_df.columns)
            for shard, assigned_count in (
                round_assignments[-1].groupBy("shard").count().collect()
            ):
                loads[shard] += assigned_count
        assignments_df = materialize(reduce(DataFrame.union, round_assignments))
    return indexed_df.join(assignments_df, "number").select("row.*", "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 250_000
) -> None:
    """Write the output of `assign_shards` to a new folder as `shard=N/part=M`, in slot order.

    Each shard is split into parts of `rows_per_file` slots, so no task has to hold a whole shard.
    """
    part = F.floor(F.col("slot") / rows_per_file)
    partitioned_df = sharded_df.withColumn("part", part).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.parquet(
        path, partitionBy=["shard", "part"]
    )


def _hash_to_ring(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _RING_BITS)


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that is a single query plan node regardless of the shard count."""
    return F.from_json(F.lit(str(list(values))), "array<long>")


def _lookup_ring_shard(
    df: DataFrame, shards: Sequence[int], virtual_nodes: int, seed: int
) -> DataFrame:
    """Add the `shard` of the first virtual node at or after each row's `position`.

    The ring is divided into equal-width cells, roughly one per node, which turns the range lookup
    into an equi-join. The broadcast table has at most about three rows per virtual node.
    """
    cell_bits = _RING_BITS - (len(shards) * virtual_nodes).bit_length()
    range_start = F.col("after") + 1
    range_end = F.least("up_to", F.lit(2**_RING_BITS - 1))
    ranges_df = _build_ring_ranges(
        df.sparkSession, shards, virtual_nodes, seed
    ).withColumn(
        "cell",
        F.explode(
            F.sequence(
                F.shiftright(range_start, cell_bits), F.shiftright(range_end, cell_bits)
            )
        ),
    )
    in_cell = F.shiftright("position", cell_bits) == F.col("cell")
    in_range = F.col("position").between(range_start, range_end)
    return df.join(F.broadcast(ranges_df), in_cell & in_range).select(
        *df.columns, "shard"
    )


def _build_ring_ranges(
    spark: SparkSession, shards: Sequence[int], virtual_nodes: int, seed: int
) -> DataFrame:
    """Return each node's hash range. Nodes repeat one ring length later to handle wraparound."""
    nodes_df = spark.range(virtual_nodes, numPartitions=1).select(
        "id", F.explode(_array_literal(shards).cast("array<int>")).alias("shard")
    )
    position = _hash_to_ring(F.col("shard"), F.col("id"), F.lit(seed))
    unrolled_df = nodes_df.withColumn(
        "up_to", F.explode(F.array(position, position + 2**_RING_BITS))
    )
    previous_position = F.lag("up_to", default=-1).over(
        Window.orderBy("up_to", "shard")
    )
    return unrolled_df.withColumn("after", previous_position).filter(
        F.col("after") < 2**_RING_BITS
    )
