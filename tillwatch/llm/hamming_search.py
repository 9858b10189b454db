"""Exact nearest neighbour search over binary codes using incremental multi-index hashing.

Based on Norouzi et al., "Fast Exact Search in Hamming Space with Multi-Index Hashing". Codes are
split into m segments, each the key of a hash table. Step t probes table t mod m at radius t div m.
Any code not seen by the end of step t differs from the query in more than t bits, so a query can
stop as soon as its kth verified distance is at most t.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task
indexes one shard and searches it for one block, then the per-shard top k are merged for each query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    chunk_by_size,
    ragged_indices,
)
from tillwatch.llm.tables import materialize
from tillwatch.llm.texts import Texts
from tillwatch.operators.joins import join_lookup

_PAIRS_PER_BATCH = 2**19
_NOT_FOUND = np.iinfo(np.int64).max


def binary_quantize(vector: Column) -> Column:
    """Quantize a vector to one bit per element (1 if positive), zero-padded to whole bytes.

    Returns null if the vector is null, empty or contains a null or NaN element.
    """

    def encode_hex_byte(offset: Column) -> Column:
        bits = (
            F.when(F.get(vector, offset + bit) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return F.lpad(F.hex(sum(bits)), 2, "0")

    is_valid = (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x)
    )
    hex_bytes = F.transform(
        F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8)), encode_hex_byte
    )
    return F.when(is_valid, F.unhex(F.array_join(hex_bytes, "")))


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    shard_codes: int = 2**19,
    block_queries: int = 2**15,
) -> DataFrame:
    """Find the `k` nearest `corpus` rows per query. Both inputs need `vec_id` and a binary `code`.

    Returns `query_id`, a 1-based `rank`, `neighbour_id` and the Hamming `distance`. Ties are broken
    by smallest id. Self-matches are not excluded. Only codes of equal length are compared. Rows
    with a null id or a null or empty code are ignored, and duplicate rows count once.
    `shard_codes` and `block_queries` control task size and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    valid_queries = materialize(
        _filter_valid_codes(queries).withColumnRenamed("vec_id", "query_id")
    )
    query_codes = valid_queries.select("code").distinct()
    # Among rows with the same code, only the k smallest ids can appear in any result.
    corpus_codes = materialize(
        _top_k(_filter_valid_codes(corpus), k, "vec_id").drop("rank")
    )

    num_blocks = max(1, math.ceil(query_codes.count() / block_queries))
    num_cores = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(
        max(corpus_codes.count() / shard_codes, num_cores / num_blocks)
    )
    candidates = (
        _partition_and_replicate(
            query_codes, own=("block", num_blocks), every=("shard", num_shards)
        )
        .cogroup(
            _partition_and_replicate(
                corpus_codes, own=("shard", num_shards), every=("block", num_blocks)
            )
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "code binary, neighbour_id long, distance int",
        )
    )
    neighbours = (
        _top_k(candidates, k, "distance", "neighbour_id")
        .groupBy("code")
        .agg(
            F.collect_list(F.struct("rank", "neighbour_id", "distance")).alias(
                "nearest"
            )
        )
    )
    return join_lookup(valid_queries, neighbours, ["code"], "inner").select(
        "query_id", F.inline("nearest")
    )


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    deduplicated = df.select(F.col("vec_id").cast("long"), "code").distinct()
    return deduplicated.filter(F.col("vec_id").isNotNull() & (F.length("code") > 0))


def _top_k(df: DataFrame, k: int, *order: str) -> DataFrame:
    """Return the top `k` rows per `code`, ranked by the `order` columns.

    Spark applies the limit in each task before the shuffle, which limits skew from hot keys.
    """
    rank = F.row_number().over(Window.partitionBy("code").orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _partition_and_replicate(
    df: DataFrame, own: tuple[str, int], every: tuple[str, int]
) -> GroupedData:
    """Hash each row to one `own` partition and replicate it across all `every` partitions.

    Both arguments are (column name, partition count) tuples.
    """
    (partition_col, num_partitions), (replica_col, num_replicas) = own, every
    return df.select(
        "*",
        F.length("code").alias("bytes"),
        F.pmod(F.xxhash64("code"), F.lit(num_partitions))
        .cast("int")
        .alias(partition_col),
        F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_col),
    ).groupBy("bytes", "shard", "block")


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    best = np.empty((len(block), 0), np.int64)
    if len(block) and len(shard):
        best = MultiIndex(_to_code_matrix(shard)).search(_to_code_matrix(block), k)
    return pa.table(
        {
            "code": block["code"].take(np.repeat(np.arange(len(block)), best.shape[1])),
            "neighbour_id": shard["vec_id"].take(best.ravel() & 0xFFFFFFFF),
            "distance": (best.ravel() >> 32).astype(np.int32),
        }
    )


def _to_code_matrix(table: pa.Table) -> np.ndarray:
    return Texts.of(table["code"].combine_chunks()).as_array().reshape(len(table), -1)


class MultiIndex:
    """Index with one hash table per code segment. Each input code is a row of bytes."""

    def __init__(self, codes: np.ndarray):
        bits = np.arange(8 * codes.shape[1])
        segments = np.array_split(bits, math.ceil(len(bits) / len(codes).bit_length()))
        self._tables = [_SegmentTable(codes, segment) for segment in segments]
        self._words = _pack_uint64(codes)

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's `k` nearest codes in order, packed as `distance << 32 | row`."""
        words = _pack_uint64(queries)
        keys = [table.keys(queries) for table in self._tables]
        best = np.full((len(queries), min(k, len(self._words))), _NOT_FOUND)
        active_queries, step = np.arange(len(queries)), 0
        while len(active_queries):
            radius, segment = divmod(step, len(self._tables))
            for key_idx, rows in self._tables[segment].probe(
                keys[segment][active_queries], radius
            ):
                query_idx = active_queries[key_idx]
                distance = np.bitwise_count(words[query_idx] ^ self._words[rows]).sum(
                    1, np.int64
                )
                _keep_best(best, query_idx, distance << 32 | rows)
            active_queries = active_queries[best[active_queries, -1] >> 32 > step]
            step += 1
        return best


class _SegmentTable:
    """Hash table mapping the value of one bit segment to the row indices of matching codes."""

    def __init__(self, codes: np.ndarray, bits: np.ndarray):
        self._bits = bits.tolist()
        keys = self.keys(codes)
        self._rows = np.argsort(keys)
        self._offsets = sizes_to_offsets(np.bincount(keys, minlength=2 ** len(bits)))
        self._bits_set = np.bitwise_count(np.arange(2 ** len(bits)))

    def keys(self, codes: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(codes), np.int64)
        for bit in self._bits:
            keys = keys << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return keys

    def probe(
        self, keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (key index, row index) pairs that differ in exactly `radius` key bits."""
        flip_masks = np.flatnonzero(self._bits_set == radius)
        for key_chunk in chunk_by_size(
            np.full(len(keys), len(flip_masks)), _PAIRS_PER_BATCH
        ):
            buckets = (keys[key_chunk, None] ^ flip_masks).ravel()
            starts = self._offsets[buckets]
            ends = self._offsets[buckets + 1]
            for bucket_chunk in chunk_by_size(ends - starts, _PAIRS_PER_BATCH):
                probe_idx, offset = ragged_indices(
                    ends[bucket_chunk] - starts[bucket_chunk]
                )
                probe_idx += bucket_chunk.start
                yield key_chunk.start + probe_idx // len(flip_masks), self._rows[
                    starts[probe_idx] + offset
                ]


def _pack_uint64(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)


def _keep_best(best: np.ndarray, query: np.ndarray, found: np.ndarray) -> None:
    """Merge the `found` candidates into the sorted rows of `best` in place, dropping duplicates."""
    is_better = found < best[query, -1]
    updated_queries = np.unique(query[is_better])
    k = best.shape[1]
    query = np.concatenate([query[is_better], np.repeat(updated_queries, k)])
    found = np.concatenate([found[is_better], best[updated_queries].ravel()])
    order = np.lexsort((found, query))
    order = order[is_run_start(query[order]) | is_run_start(found[order])]
    query, found = query[order], found[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    best[query[rank < k], rank[rank < k]] = found[rank < k]
