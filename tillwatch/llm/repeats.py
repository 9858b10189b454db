"""Exact substring deduplication with a sparse, distributed suffix array.

Sorting every suffix would shuffle many times the corpus size, so only a subset is sorted:

1. Every window of `length` bytes has an *anchor*: the position of its minimizer, the n-gram with
   the smallest hash. Identical windows have identical anchors. Adjacent windows usually share an
   anchor and form a *segment*. Periodic text produces consecutive duplicate segments, which are
   resolved locally.
2. The n-gram hash determines the anchor's *bucket* in the suffix array. Singleton buckets have
   nothing to match, which excludes most of the text from the sort.
3. The remaining segments are partitioned by bucket. `suffix_sort` orders them with hash-based
   comparisons and verifies the order against the raw bytes.
4. A bucket too large for one task, such as that of a boilerplate line, is split: its segments feed
   a recursive pass, which deduplicates them and anchors the rest on longer n-grams.

The result is exact: no byte is removed or retained based on a rolling hash alone.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    chunk_by_size,
    splitmix64,
)
from tillwatch.llm.suffix_sort import Suffixes, compute_match_extents
from tillwatch.llm.tables import (
    Materializer,
    deduplicate_texts,
    pack_row_struct,
    materialize,
    text_bytes,
    text_digest,
    workspace,
)
from tillwatch.llm.texts import SLICE_BYTES, Texts, rebatch_by_bytes
from tillwatch.operators.joins import join_lookup

_ANCHOR_SCHEMA = (
    "text_id long, bucket long, start int, anchor int, end int, echoes_end int"
)
_SEGMENT_SCHEMA = (
    "text_id long, bucket long, start int, anchor int, crowded boolean, text binary"
)
_SPAN_SCHEMA = "text_id long, start long, end long"

# Anchoring makes several passes over eight bytes per input byte, so slices should fit in CPU cache.
_ANCHOR_SLICE_BYTES = 2**16


def remove_repeats(
    documents: DataFrame, length: int = 200, bucket_rows: int = 8192
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Adds `removed`, the sorted maximal removed spans as `start` and `end` byte offsets, and `kept`,
    the remaining bytes. All occurrences are removed, including overlapping ones and those within
    one document. Matches never cross document boundaries. `bucket_rows` limits how much one task
    must sort at once and does not affect the result.

    Each row is a separate document regardless of its other columns, so duplicate rows match each
    other. A null text is treated as empty; a text shorter than `length` is left unchanged.
    """
    retained_bytes = F.arrow_udf(_remove_byte_spans, "binary")(
        text_bytes("row.text"), "removed"
    )
    with_spans = _add_removed_spans(
        documents.drop("removed", "kept"), length, bucket_rows
    )
    return with_spans.select("row.*", "removed", retained_bytes.alias("kept"))


def deduplicate_passages(
    documents: DataFrame, length: int = 200, bucket_rows: int = 8192
) -> DataFrame:
    """Remove repeated passages from `text`, using the same matching as `remove_repeats`.

    A character split by a span boundary is removed entirely. Documents whose text is fully removed
    are dropped; documents that were already empty are retained.
    """
    text = F.col("row.text").cast("binary")
    is_fully_removed = F.exists(
        "removed", lambda span: span["end"] - span["start"] == F.length(text)
    )
    deduplicated_text = F.arrow_udf(_remove_character_spans, "string")(text, "removed")
    return (
        _add_removed_spans(documents, length, bucket_rows)
        .filter(~is_fully_removed)
        .select(F.col("row").withField("text", deduplicated_text).alias("row"))
        .select("row.*")
    )


def _add_removed_spans(
    documents: DataFrame, length: int, bucket_rows: int
) -> DataFrame:
    """Return each document as a `row` struct alongside its `removed` spans."""
    if length < 1 or bucket_rows < 2:
        raise ValueError("length must be at least 1, and bucket_rows at least 2.")
    with workspace(documents.sparkSession) as materializer:
        spans = materialize(
            _find_repeated_spans(
                documents.select("text"), length, bucket_rows, materializer
            )
        )
    with_digest = documents.select(
        pack_row_struct(documents), text_digest().alias("digest")
    )
    removed = F.coalesce("removed", F.array().cast(spans.schema["removed"].dataType))
    return join_lookup(with_digest, spans, ["digest"]).select(
        "row", removed.alias("removed")
    )


def _find_repeated_spans(
    df: DataFrame,
    length: int,
    bucket_rows: int,
    materializer: Materializer,
    depth: int = 0,
) -> DataFrame:
    """Return `digest` and `removed` for each distinct text that contains a repeat."""
    candidates = df.filter(F.octet_length("text") >= length)
    texts = materializer(deduplicate_texts(candidates, F.count("*").alias("copies")))
    contents = texts.select("text_id", "text")
    anchors = materializer(
        contents.mapInArrow(partial(_find_anchors, length, depth), _ANCHOR_SCHEMA)
    )
    segments = _find_shared_segments(contents, anchors, bucket_rows, materializer)

    duplicate_spans = texts.filter(F.col("copies") > 1).select(
        "text_id", F.lit(0), F.octet_length("text")
    )
    periodic_spans = anchors.dropna(subset=["echoes_end"]).select(
        "text_id", "start", "echoes_end"
    )
    spans = (
        segments.filter(~F.col("crowded"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_match_segments, length), _SPAN_SCHEMA)
        .union(duplicate_spans)
        .union(periodic_spans)
    )
    skewed_segments = segments.filter("crowded")
    if not skewed_segments.isEmpty():
        segment_spans = _find_repeated_spans(
            skewed_segments.select("text"), length, bucket_rows, materializer, depth + 1
        )
        occurrences = skewed_segments.withColumn("digest", text_digest())
        spans = spans.unionByName(
            join_lookup(occurrences, segment_spans, ["digest"], "inner")
            .select("text_id", F.col("start").alias("at"), F.inline("removed"))
            .select(
                "text_id",
                *(
                    (F.col("at") + F.col(bound)).alias(bound)
                    for bound in ("start", "end")
                ),
            )
        )
    return _merge_spans(spans).join(texts, "text_id").select("digest", "removed")


def _find_shared_segments(
    texts: DataFrame, anchors: DataFrame, bucket_rows: int, materializer: Materializer
) -> DataFrame:
    """Return the segments that share a bucket with another segment, including their bytes."""
    buckets = (
        anchors.groupBy("bucket")
        .count()
        .filter(F.col("count") > 1)
        .select("bucket", (F.col("count") > bucket_rows).alias("crowded"))
    )
    segment_bounds = materializer(
        join_lookup(anchors, buckets, ["bucket"], "inner")
        .groupBy("text_id")
        .agg(
            F.collect_list(
                F.struct("bucket", "start", "anchor", "end", "crowded")
            ).alias("cuts")
        )
    )
    return materializer(
        texts.join(segment_bounds, "text_id").mapInArrow(
            _extract_segments, _SEGMENT_SCHEMA
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return them as a sorted array per text."""
    window = Window.partitionBy("text_id").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("text_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("text_id")
        .agg(F.sort_array(F.collect_list("span")).alias("removed"))
    )


def _choose_ngram_length(length: int, depth: int) -> int:
    """Choose longer n-grams on each pass. At `length`, a bucket holds only identical segments."""
    return max(1, (length // 4, length * 9 // 10, length)[min(depth, 2)])


def _find_anchors(
    length: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_length = _choose_ngram_length(length, depth)
    for batch in rebatch_by_bytes(batches, "text", _ANCHOR_SLICE_BYTES):
        texts = Texts.of(batch["text"])
        hashes = _hash_ngrams(texts.as_array(), ngram_length, seed=depth)
        text_indices, starts, anchors, ends = _compute_segment_bounds(
            texts, hashes, length, ngram_length
        )
        buckets = hashes[anchors].view(np.int64)
        first_in_run = np.flatnonzero(
            ~_is_consecutive_duplicate(texts, text_indices, buckets, starts, ends)
        )
        last_in_run = np.append(first_in_run[1:], len(ends)) - 1
        start, anchor, end = (
            np.stack([starts, anchors, ends]) - texts.offsets[text_indices]
        ).astype("i4")
        yield pa.record_batch(
            {
                "text_id": batch["text_id"].take(text_indices[first_in_run]),
                "bucket": buckets[first_in_run],
                "start": start[first_in_run],
                "anchor": anchor[first_in_run],
                "end": end[first_in_run],
                "echoes_end": pa.array(
                    end[last_in_run], mask=last_in_run == first_in_run
                ),
            }
        )


def _compute_segment_bounds(
    texts: Texts, hashes: np.ndarray, length: int, ngram_length: int
) -> np.ndarray:
    """Return four rows: each segment's text index and its start, anchor and end buffer offsets."""
    sort_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _reduce_sliding_windows(
        sort_keys, length - ngram_length + 1, np.minimum
    )
    is_segment_start = is_run_start(minimizers)
    is_segment_start[texts.offsets[:-1]] = True
    starts = np.flatnonzero(is_segment_start)
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    last_windows = np.append(starts[1:], len(minimizers)) - 1
    ends = np.minimum(last_windows + length, texts.offsets[text_indices + 1])
    anchors = minimizers[starts].astype(np.uint32)
    return np.stack([text_indices, starts, anchors, ends])[:, ends - starts >= length]


def _is_consecutive_duplicate(
    texts: Texts,
    text_indices: np.ndarray,
    buckets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Check whether each segment is byte-identical to the previous segment in the same text."""
    segments = Suffixes(texts.as_array(), starts, ends - starts)
    is_duplicate = ~(
        is_run_start(text_indices)
        | is_run_start(buckets)
        | is_run_start(segments.lengths)
    )
    candidates = np.flatnonzero(is_duplicate)
    for chunk in chunk_by_size(segments.lengths[candidates], SLICE_BYTES):
        indices = candidates[chunk]
        is_duplicate[indices] = (
            segments.common_length(indices - 1, indices) == segments.lengths[indices]
        )
    return is_duplicate


def _hash_ngrams(data: np.ndarray, ngram_length: int, seed: int) -> np.ndarray:
    factors = iter(splitmix64(np.arange(64) + 64 * seed) | 1)
    return _reduce_sliding_windows(
        data * next(factors), ngram_length, lambda a, b: a * next(factors) + b
    )


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on every pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        texts, text_indices = (
            Texts.of(batch["text"]),
            batch["cuts"].value_parent_indices().to_numpy(),
        )
        segments = pa.RecordBatch.from_struct_array(batch["cuts"].flatten())
        starts, ends = (
            texts.offsets[text_indices] + segments[bound].to_numpy()
            for bound in ("start", "end")
        )
        segments = segments.drop_columns("end").add_column(
            0, "text_id", batch["text_id"].take(text_indices)
        )
        for chunk in chunk_by_size(ends - starts, SLICE_BYTES):
            bounds = zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)
            data = b"".join([texts.data[start:end] for start, end in bounds])
            segment_texts = Texts(data, sizes_to_offsets(ends[chunk] - starts[chunk]))
            yield segments[chunk].append_column("text", segment_texts.to_arrow())


def _match_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_bucket(rebatch_by_bytes(batches, "text", 2 * SLICE_BYTES)):
        segments = Texts.of(batch["text"])
        anchor = batch["anchor"].to_numpy()
        data = segments.as_array()
        prefix_lengths = (anchor - batch["start"].to_numpy()).astype(np.int64)
        anchor_offsets = segments.offsets[:-1] + prefix_lengths
        bucket_starts = np.flatnonzero(is_run_start(batch["bucket"].to_numpy()))
        left_extent, right_extent = compute_match_extents(
            before=Suffixes(data[::-1], len(data) - anchor_offsets, prefix_lengths),
            after=Suffixes(data, anchor_offsets, segments.offsets[1:] - anchor_offsets),
            bucket_sizes=np.diff(bucket_starts, append=len(batch)),
            length=length,
        )
        spans = {
            "text_id": batch["text_id"],
            "start": anchor - left_extent,
            "end": anchor + right_extent,
        }
        yield pa.record_batch(spans).filter(left_extent + right_extent > 0)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no bucket spans two batches. The input must be sorted by bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        buckets = batch["bucket"].to_numpy()
        if last_bucket_start := int(np.searchsorted(buckets, buckets[-1])):
            yield batch[:last_bucket_start]
        pending = [batch[last_bucket_start:]]
    yield from pending


def _get_retained_chunks(text: bytes, removed: list[dict]) -> list[bytes]:
    starts = [0, *(span["end"] for span in removed)]
    ends = [*(span["start"] for span in removed), len(text)]
    return [text[start:end] for start, end in zip(starts, ends, strict=True)]


def _remove_byte_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    retained_chunks = map(
        _get_retained_chunks, (text.as_py() for text in texts), removed.to_pylist()
    )
    return pa.array(map(b"".join, retained_chunks), pa.binary())


def _remove_character_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_spans(text: bytes | None, spans: list[dict]) -> str | None:
        if text is None:
            return None
        return "".join(
            chunk.decode(errors="ignore") for chunk in _get_retained_chunks(text, spans)
        )

    return pa.array(
        map(remove_spans, (text.as_py() for text in texts), removed.to_pylist()),
        pa.string(),
    )
