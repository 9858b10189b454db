"""Exact near-duplicate detection for embeddings using an epsilon grid order join.

Based on Böhm et al., "Epsilon Grid Order: An Algorithm for the Similarity Join on Massive
High-Dimensional Data". Unit vectors with cosine similarity >= t are within epsilon = sqrt(2 - 2t)
of each other, and so are their projections onto the leading principal axes. Vectors are sorted by
their cell in a grid of that width. The sorted sequence is then self-joined by recursively splitting
it into intervals and pruning interval pairs whose bounding boxes are more than epsilon apart.

Spark joins run the recursion down to block level, and each task continues it within a block pair.
Tasks return link counts and a spanning forest, so a dense cluster's pairs are never materialized.

Pruning effectiveness depends on how much variance the leading axes explain. When they explain
little, the join is still exact, but its cost is quadratic in the number of vectors per label.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tillwatch.functions.rows import fingerprint
from tillwatch.llm.arrays import sizes_to_offsets, ragged_indices
from tillwatch.llm.components import assign_component_ids, find_component_roots
from tillwatch.llm.ordering import add_prefix_sum
from tillwatch.llm.tables import Materializer, pack_row_struct, materialize, workspace
from tillwatch.llm.texts import make_list_array
from tillwatch.operators.joins import join_lookup

_SPLIT_BITS = 3
_LEAF_VECTORS = 256
_MIN_BLOCK_VECTORS = 4096
_MAX_BLOCK_ELEMENTS = 2**22
_BLOCK_RESULT_SCHEMA = "node long, root long, links long"

# The join is exact for any orthonormal axes, so PCA uses only this many leading dimensions.
# This bounds the size of the moment matrix regardless of vector length.
_MAX_PCA_DIMENSIONS = 2048

# Tolerance so that rounding errors never cause a pair of bounding boxes to be wrongly pruned.
_SQUARED_DISTANCE_MARGIN = 1e-9


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    grid_axes: int = 8,
    block_vectors: int | None = None,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Adds `n_links`, the number of other directly linked rows; `component_id`, the smallest `vec_id`
    in the connected component; and `kept`, whether that is the row's own id. `grid_axes` and
    `block_vectors` only affect performance. By default, block size scales with the input, up to
    what fits in a task's memory.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite element. Vectors of different lengths are not compared. Duplicate rows link
    to each other. A null `vec_id` can be linked but is never chosen as the component id.
    """
    is_valid_block_size = block_vectors is None or block_vectors >= 1
    if not -1 <= threshold <= 1 or grid_axes < 1 or not is_valid_block_size:
        raise ValueError(
            "Expected a threshold from -1 to 1, and at least one axis and vector."
        )
    # Floats are upcast to double inside the tasks, which is lossless and halves every shuffle.
    is_float32 = (
        vectors.select("embedding").schema[0].dataType.elementType == FloatType()
    )
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    digest = F.array(*fingerprint("label", "embedding").values())
    keyed = vectors.select(
        pack_row_struct(vectors, "n_links", "component_id", "kept"),
        F.struct("label", F.size(vector).alias("length")).alias("group"),
        vector.alias("vector"),
        F.when(_is_comparable(vector), digest).alias("digest"),
    )
    with workspace(vectors.sparkSession) as store:
        points = store(
            keyed.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                *(F.first(name).alias(name) for name in ("group", "vector")),
                F.count("*").alias("copies"),
                F.min("row.vec_id").alias("first_id"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        matches = store(_self_join(points, threshold, grid_axes, block_vectors, store))
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        roots = find_component_roots(
            matches.select(F.col("node").alias("left"), F.col("root").alias("right"))
        )
        total_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("links")
        components = assign_component_ids(
            points.join(link_counts, "node", "left"), "node", roots
        )
        component_lookup = materialize(
            components.select("digest", "component_id", total_links)
        )
    vec_id = F.col("row.vec_id")
    component_id = F.coalesce("component_id", vec_id)
    return join_lookup(keyed, component_lookup, ["digest"]).select(
        "row.*",
        F.zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        vec_id.eqNullSafe(component_id).alias("kept"),
    )


def _is_comparable(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.col("label").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)


def _self_join(
    points: DataFrame,
    threshold: float,
    grid_axes: int,
    block_vectors: int | None,
    store: Materializer,
) -> DataFrame:
    """Return the `links` count and local component `root` of each linked `node`, per block pair."""
    max_squared_distance = 2 - 2 * threshold + _SQUARED_DISTANCE_MARGIN
    axes = _compute_principal_axes(points, grid_axes)

    def project(vectors: pa.Array) -> pa.Array:
        projections = _normalize_vectors(vectors, len(axes)) @ axes
        return make_list_array(
            np.full(len(projections), axes.shape[1]), projections.ravel()
        )

    projection = F.arrow_udf(project, "array<double>")("vector").alias("place")
    cell = F.transform("place", lambda x: F.floor(x / math.sqrt(max_squared_distance)))
    projected = store(points.select("group", "node", projection)).withColumn(
        "cell", cell
    )
    block_size = _block_size(points, axes.shape[1], block_vectors)
    sequence = store(
        add_prefix_sum(projected, ["group"], ["cell", "place", "node"], F.lit(1), store)
        .withColumn("block", F.floor(F.col("before") / block_size))
        .drop("cell")
    )
    block_pairs = _close_blocks(
        sequence, axes.shape[1], max_squared_distance, store
    ).withColumn("block", F.explode(F.array_distinct(F.array("left", "right"))))
    return (
        sequence.join(points.select("node", "copies", "vector"), "node")
        .join(block_pairs, ["group", "block"])
        .groupBy("group", "left", "right")
        .applyInArrow(
            lambda rows: _BlockJoin(rows, threshold, max_squared_distance).run(),
            _BLOCK_RESULT_SCHEMA,
        )
    )


def _block_size(points: DataFrame, axes: int, target_size: int | None) -> Column:
    """Return the number of vectors per block for each `group`, capped to fit in task memory.

    A block is shuffled once per nearby block, so unless `target_size` is given, use only as many
    blocks as are needed to keep all cores busy.
    """
    if target_size is None:
        num_blocks = 4 * points.sparkSession.sparkContext.defaultParallelism
        target_size = max(_MIN_BLOCK_VECTORS, points.count() // num_blocks)
    return F.least(
        F.lit(target_size), F.ceil(_MAX_BLOCK_ELEMENTS / (F.col("group.length") + axes))
    )


def _close_blocks(
    sequence: DataFrame, axes: int, reach: float, store: Materializer
) -> DataFrame:
    """Return each `group`'s block pairs (`left` <= `right`) within squared distance `reach`."""

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy("group", interval.alias("block")).agg(
            F.array(*(F.min(F.col(low_col)[axis]) for axis in range(axes))).alias(
                "low"
            ),
            F.array(*(F.max(F.col(high_col)[axis]) for axis in range(axes))).alias(
                "high"
            ),
        )

    def key_by_parent(intervals: DataFrame, side: str, name: str) -> DataFrame:
        parent = F.shiftright("block", _SPLIT_BITS).alias(side)
        return intervals.select(
            "group", parent, F.struct("block", "low", "high").alias(name)
        )

    def axis_distance(axis: int) -> Column:
        gap_above = F.col("a.low")[axis] - F.col("b.high")[axis]
        gap_below = F.col("b.low")[axis] - F.col("a.high")[axis]
        return F.greatest(gap_above, gap_below, F.lit(0.0))

    blocks = store(compute_bounding_boxes(sequence, F.col("block"), "place", "place"))
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    pairs = blocks.filter(F.col("block") == 0).select(
        "group", F.col("block").alias("left"), F.col("block").alias("right")
    )
    for shift in reversed(range(0, last_block.bit_length(), _SPLIT_BITS)):
        intervals = compute_bounding_boxes(
            blocks, F.shiftright("block", shift), "low", "high"
        )
        pairs = store(
            pairs.join(
                key_by_parent(intervals, side="left", name="a"), ["group", "left"]
            )
            .join(key_by_parent(intervals, side="right", name="b"), ["group", "right"])
            .filter(F.col("a.block") <= F.col("b.block"))
            .filter(sum(axis_distance(axis) ** 2 for axis in range(axes)) <= reach)
            .select(
                "group", F.col("a.block").alias("left"), F.col("b.block").alias("right")
            )
        )
    return pairs


def _compute_principal_axes(points: DataFrame, count: int) -> np.ndarray:
    """Return the top `count` principal axes of the normalized vectors as orthonormal columns.

    Shorter vectors are zero-padded.
    """
    length = min(points.agg(F.max("group.length")).first()[0] or 1, _MAX_PCA_DIMENSIONS)
    moment_totals = (
        points.select("vector")
        .mapInArrow(partial(_compute_moments, length), "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    moments = np.zeros((length + 1, length + 1))
    moments.flat[moment_totals["cell"].to_numpy()] = moment_totals["total"].to_numpy()
    sums = moments[-1, :-1]
    num_vectors = max(moments[-1, -1], 1)
    scatter = moments[:-1, :-1] - np.outer(sums, sums) / num_vectors
    return np.linalg.eigh(scatter, UPLO="L").eigenvectors[:, ::-1][:, :count]


def _compute_moments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the count, sums and second moments of a partition's normalized vectors.

    Appending a 1 to each vector gives all three in a single matrix product. The matrix is
    symmetric, so only its lower triangle is emitted.
    """
    moments = np.zeros((length + 1, length + 1))
    for batch in batches:
        augmented = np.pad(
            _normalize_vectors(batch["vector"], length),
            ((0, 0), (0, 1)),
            constant_values=1,
        )
        moments += augmented.T @ augmented
    flat_indices = np.flatnonzero(np.tril(moments))
    yield pa.record_batch({"cell": flat_indices, "total": moments.take(flat_indices)})


def _normalize_vectors(vectors: pa.Array, length: int) -> np.ndarray:
    """L2-normalize each vector, then truncate or zero-pad it to `length` dimensions."""
    values, (row_idx, col_idx) = _rescale_vectors(vectors), ragged_indices(
        vectors.value_lengths().to_numpy()
    )
    values /= np.sqrt(np.bincount(row_idx, np.square(values)))[row_idx]
    matrix = np.zeros((len(vectors), length))
    in_bounds = col_idx < length
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Scale each vector by a power of two and return the flattened values.

    The scaling is exact and prevents overflow or underflow when the values are squared.
    """
    values = vectors.flatten().to_numpy().astype(float)
    lengths = vectors.value_lengths().to_numpy()
    _, exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), sizes_to_offsets(lengths)[:-1])
    )
    return np.ldexp(values, -np.repeat(exponents, lengths), out=values)


class _BlockJoin:
    """Recursive similarity join within a single block or between two blocks."""

    def __init__(self, rows: pa.Table, threshold: float, reach: float):
        rows = rows.sort_by("before").combine_chunks().to_batches()[0]
        self._threshold, self._reach = threshold, reach
        self._nodes = rows["node"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._vectors = _rescale_vectors(rows["vector"]).reshape(len(rows), -1)
        self._squares = np.square(self._vectors).sum(axis=1)
        self._rough = (self._vectors / np.sqrt(self._squares)[:, None]).astype(
            np.float32
        )
        self._rough_error = (self._rough.shape[1] + 2) * np.finfo(np.float32).eps
        self._places = rows["place"].flatten().to_numpy().reshape(len(rows), -1)
        self._blocks = rows["block"].to_numpy()
        self._links = np.zeros(len(rows), np.int64)
        self._roots = np.arange(len(rows))

    def run(self) -> pa.Table:
        right_start = int(np.searchsorted(self._blocks, self._blocks[-1]))
        right = slice(right_start, len(self._blocks))
        self._join(slice(0, right_start) if right_start else right, right)
        result = {
            "node": self._nodes,
            "root": self._nodes[self._roots],
            "links": self._links,
        }
        return pa.table(result).filter(self._links > 0)

    def _join(self, left: slice, right: slice) -> None:
        """Recursively join two intervals. `left` must equal `right` or lie entirely before it."""
        if self._squared_gap(left, right) > self._reach:
            return
        if max(left.stop - left.start, right.stop - right.start) <= _LEAF_VECTORS:
            self._compare(left, right)
            return
        for left_half in _split_in_half(left):
            for right_half in _split_in_half(right):
                if left_half.start <= right_half.start:
                    self._join(left_half, right_half)

    def _squared_gap(self, left: slice, right: slice) -> float:
        a, b = self._places[left], self._places[right]
        gaps = np.maximum(a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0))
        return np.square(np.maximum(gaps, 0)).sum()

    def _compare(self, left: slice, right: slice) -> None:
        """Prefilter pairs in float32, allowing for worst-case error, then verify in float64."""
        is_candidate = (
            self._rough[left] @ self._rough[right].T
            >= self._threshold - self._rough_error
        )
        if left == right:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return
        rows = left.start + np.flatnonzero(is_candidate.any(axis=1))
        columns = right.start + np.flatnonzero(is_candidate.any(axis=0))
        norms = np.sqrt(np.outer(self._squares[rows], self._squares[columns]))
        is_match = (
            self._vectors[rows] @ self._vectors[columns].T / norms >= self._threshold
        )
        row_idx, col_idx = np.nonzero(is_match & (rows[:, None] < columns))
        first, second = rows[row_idx], columns[col_idx]
        np.add.at(self._links, first, self._copies[second])
        np.add.at(self._links, second, self._copies[first])
        self._unite(first, second)

    def _unite(self, first: np.ndarray, second: np.ndarray) -> None:
        roots = self._roots
        while (roots_differ := roots[first] != roots[second]).any():
            first = roots[first[roots_differ]]
            second = roots[second[roots_differ]]
            np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]


def _split_in_half(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_VECTORS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
