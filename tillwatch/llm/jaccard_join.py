"""Exact near-duplicate clustering using a vertically partitioned Jaccard join on word shingles.

Shingles are globally ordered by their 64-bit hash. Partitioning the hash range into *fragments*
splits each document's shingle set into *segments*. Segments in different fragments are disjoint,
so fragments can be processed independently:

1. Find the shingles shared by multiple texts in each fragment, and prune texts with too few.
2. Generate candidates by prefix filtering: texts must share one of their rarest shingles early
   enough in the frequency order to meet the threshold.
3. Count each candidate pair's partial overlap per fragment, then sum the counts per pair.

A cluster of a million near-duplicates has half a trillion links, but a million can connect it. Each
text is therefore first paired only with the most central text containing each of its rare shingles.
A second pass checks all candidates still in different components, so no link between two
components is missed.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics".
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import combine_hashes, count_values, is_run_start
from tillwatch.llm.components import (
    assign_component_ids,
    find_component_roots,
    add_component_root,
)
from tillwatch.llm.tables import (
    Materializer,
    deduplicate_texts,
    pack_row_struct,
    materialize,
    text_digest,
    workspace,
)
from tillwatch.llm.texts import (
    Texts,
    make_byte_table,
    rebatch_by_bytes,
    make_list_array,
    per_text,
)
from tillwatch.operators.joins import join_lookup

_IS_WORD_BYTE = make_byte_table(lambda byte: not byte.isspace())
_HAS_WORD_PATTERN = r"[^\x20\x09-\x0D]"

_SEGMENTS_SCHEMA = "fragment long, shingles array<long>, holders array<long>"
_SHINGLES_PER_FRAGMENT = 2**19
_SHARED_CACHE_SLOTS = 2**18

# Few texts reach the overlap-counting stage, so 2**4 coarser fragments are enough.
_OVERLAP_FRAGMENT_BITS = 4


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set contains its
    distinct n-grams of `shingle_words` words, or its whole word sequence if that is shorter. Two
    documents are linked when the Jaccard similarity of their sets is at least `threshold`.

    Null, empty or blank text has an empty set and no links. All input rows are returned, including
    duplicates. A null `doc_id` can be linked but is never chosen as the component id.
    """
    clusters = _cluster_texts(documents, shingle_words, threshold)
    keyed = documents.select(
        pack_row_struct(documents, "n_shingles", "component_id"),
        text_digest().alias("digest"),
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        keyed.row.doc_id
    )
    return join_lookup(keyed, clusters, ["digest"]).select(
        "row.*", "n_shingles", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group, choosing the smallest `doc_id`.

    Documents without words belong to no group and are always kept.
    """
    representatives = _cluster_texts(documents, shingle_words, threshold).filter(
        "leads"
    )
    has_word = F.coalesce(F.col("text").rlike(_HAS_WORD_PATTERN), F.lit(False))
    digest_window = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"))
    deduplicated = (
        documents.filter(has_word)
        .select(pack_row_struct(documents), "doc_id", text_digest().alias("digest"))
        .withColumn("copy", F.row_number().over(digest_window))
        .filter(F.col("copy") == 1)
    )
    representative_docs = deduplicated.join(
        representatives, "digest", "left_semi"
    ).select("row.*")
    return representative_docs.union(documents.filter(~has_word))


def find_similar_pairs(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` once for each linked pair of distinct texts.

    Exact duplicates are represented by their smallest id. Links are defined as in
    `near_duplicate_groups`. Prefer that function when many texts are nearly identical, because
    the number of pairs grows quadratically with cluster size.
    """
    with workspace(documents.sparkSession) as store:
        texts, links = _build_similarity_graph(
            documents, shingle_words, threshold, store
        )
        ids = texts.select("text_id", "first_id")
        doc_links = links.join(ids.toDF("left", "a"), "left").join(
            ids.toDF("right", "b"), "right"
        )
        pair = F.array_sort(F.array("a", "b"))
        return materialize(
            doc_links.select(
                pair[0].alias("doc_id"), pair[1].alias("other_id"), "jaccard"
            )
        )


def count_links(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Add `n_links`, the number of other directly linked rows, including exact duplicates.

    Every row is counted regardless of its id; rows without words have no links. Exact duplicates
    are counted rather than paired, so the cost is the same as `find_similar_pairs`.
    """
    keyed = documents.select(
        pack_row_struct(documents, "n_links"), text_digest().alias("digest")
    )
    with workspace(documents.sparkSession) as store:
        texts, links = _build_similarity_graph(
            documents, shingle_words, threshold, store
        )
        texts = store(texts.join(keyed.groupBy("digest").count(), "digest"))
        links = store(links.select("left", "right"))
        symmetric_links = links.union(links.select("right", "left")).toDF(
            "text_id", "other"
        )
        neighbour_counts = (
            join_lookup(
                symmetric_links,
                texts.select(F.col("text_id").alias("other"), "count"),
                ["other"],
            )
            .groupBy("text_id")
            .agg(F.sum("count").alias("partners"))
        )
        duplicate_count = F.when(F.col("n_shingles") > 0, F.col("count") - 1).otherwise(
            0
        )
        n_links = (duplicate_count + F.zeroifnull("partners")).alias("n_links")
        link_counts = materialize(
            texts.join(neighbour_counts, "text_id", "left").select("digest", n_links)
        )
    return join_lookup(keyed, link_counts, ["digest"]).select("row.*", "n_links")


def _build_similarity_graph(
    documents: DataFrame, shingle_words: int, threshold: float, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts and the links between them, as computed by `_links`."""
    min_similarity = _as_fraction(threshold)
    texts, segments, prefixes = _index(documents, shingle_words, min_similarity, store)
    singletons = prefixes.withColumn("root", F.col("holder.text_id"))
    return texts, _links(
        _generate_cross_component_candidates(singletons, store),
        segments,
        min_similarity,
    )


def _cluster_texts(
    documents: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return `digest`, `n_shingles`, `component_id` and `leads` for each distinct text.

    `leads` marks the representative text of each component.
    """
    min_similarity = _as_fraction(threshold)
    with workspace(documents.sparkSession) as store:
        texts, segments, prefixes = _index(
            documents, shingle_words, min_similarity, store
        )
        roots = find_component_roots(
            _links(_generate_star_candidates(prefixes), segments, min_similarity)
        )

        postings = prefixes.select("shingle", "holder", "holder.text_id")
        with_roots = store(add_component_root(postings, "text_id", roots))
        cross_links = store(
            _links(
                _generate_cross_component_candidates(with_roots, store),
                segments,
                min_similarity,
            )
        )
        if not cross_links.isEmpty():
            roots = find_component_roots(
                cross_links.select("left", "right").union(roots)
            )
        components = assign_component_ids(texts, "text_id", roots)
        return materialize(
            components.select("digest", "n_shingles", "component_id", "leads")
        )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _index(
    documents: DataFrame, shingle_words: int, least: Fraction, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct texts, plus segments and prefix shingles for those that may be linked."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")
    count_shingles = per_text(partial(_count_distinct_shingles, shingle_words), "long")
    texts = deduplicate_texts(documents, F.min("doc_id").alias("first_id"))
    texts = store(texts.withColumn("n_shingles", count_shingles("text")))
    shared_shingles = store(_find_shared_shingles(texts, shingle_words))
    sizes = texts.select("text_id", F.col("n_shingles").alias("size"))
    ranked = store(_rank_shingles_by_frequency(shared_shingles, sizes, least, store))
    return (
        texts.drop("text"),
        store(_build_segments(ranked)),
        store(_select_prefix_shingles(ranked, least)),
    )


def _find_shared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return (`text_id`, `shingle`) rows for shingles that occur in more than one text."""
    total_shingles = texts.agg(F.sum("n_shingles")).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_fragments = max(num_partitions, total_shingles // _SHINGLES_PER_FRAGMENT)
    return (
        texts.select("text_id", "text")
        .mapInArrow(
            partial(_partition_shingles, shingle_words, num_fragments), _SEGMENTS_SCHEMA
        )
        .groupBy("fragment")
        .applyInArrow(_find_shared_in_fragment, "text_id long, shingle long")
    )


def _rank_shingles_by_frequency(
    shared_shingles: DataFrame, sizes: DataFrame, least: Fraction, store: Materializer
) -> DataFrame:
    """Rank the shared shingles of texts that have enough of them to meet the threshold `least`.

    Adds `size` and `remaining`. With a text's shingles ordered from rarest to most frequent,
    `remaining` counts the current shingle and all that follow it.
    """
    eligible_texts = store(
        shared_shingles.groupBy("text_id")
        .count()
        .join(sizes, "text_id")
        .filter(_meets_threshold(F.col("count"), least, F.col("size")))
        .drop("count")
    )
    postings = store(shared_shingles.join(eligible_texts, "text_id"))
    frequencies = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("text_id").orderBy(F.desc("count"), "shingle")
    return join_lookup(postings, frequencies, ["shingle"], "inner").select(
        "text_id",
        "size",
        "shingle",
        F.row_number().over(frequency_window).alias("remaining"),
    )


def _build_segments(ranked: DataFrame) -> DataFrame:
    fragment = F.shiftrightunsigned("shingle", 64 - _OVERLAP_FRAGMENT_BITS).alias(
        "fragment"
    )
    return ranked.groupBy("text_id", "size", fragment).agg(
        F.collect_list("shingle").alias("set")
    )


def _select_prefix_shingles(ranked: DataFrame, least: Fraction) -> DataFrame:
    """Select each text's prefix: shingles that could be the rarest it shares with a linked text.

    If a shingle is the rarest one shared, the overlap is at most `remaining`, which caps the other
    text's size at `reach`. A shingle's `centre` is the text with the highest `remaining` / `size`.
    """
    scaled_size_bound = F.col("remaining").cast("long") * (
        least.numerator + least.denominator
    )
    max_other_size = F.call_function(
        "div", scaled_size_bound, F.lit(least.numerator)
    ) - F.col("size")
    prefixes = ranked.filter(
        _meets_threshold(F.col("remaining"), least, F.col("size"))
    ).select(
        "shingle",
        (F.col("remaining") / F.col("size")).alias("centrality"),
        F.struct("text_id", "size", max_other_size.alias("reach")).alias("holder"),
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("holder.size").alias("smallest"),
        F.max(F.struct("centrality", "holder"))["holder"].alias("centre"),
    )
    return (
        join_lookup(prefixes, shingle_stats, ["shingle"], "inner")
        .filter(F.col("holder.reach") >= F.col("smallest"))
        .select("shingle", "holder", "centre")
    )


def _generate_star_candidates(prefixes: DataFrame) -> DataFrame:
    return _filter_candidate_pairs(prefixes, F.col("holder"), F.col("centre"))


def _generate_cross_component_candidates(
    holders: DataFrame, store: Materializer
) -> DataFrame:
    """Return all candidate pairs whose texts have different component `root`s.

    The largest component for each shingle is never joined with itself.
    """
    multi_root_shingles = (
        holders.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("count", "root")).alias("largest"),
        )
        .filter(F.col("groups") > 1)
    )
    postings = store(join_lookup(holders, multi_root_shingles, ["shingle"], "inner"))
    minority_postings = postings.filter(F.col("root") != F.col("largest.root")).select(
        "shingle",
        F.col("holder").alias("outsider"),
        F.col("root").alias("outsider_root"),
    )
    pairs = postings.join(minority_postings, "shingle").filter(
        F.col("root") != F.col("outsider_root")
    )
    return _filter_candidate_pairs(
        pairs, F.greatest("holder", "outsider"), F.least("holder", "outsider")
    )


def _filter_candidate_pairs(df: DataFrame, left: Column, right: Column) -> DataFrame:
    passes_size_filter = (left["size"] <= right["reach"]) & (
        right["size"] <= left["reach"]
    )
    return (
        df.filter(passes_size_filter & (left["text_id"] != right["text_id"]))
        .select(left["text_id"].alias("left"), right["text_id"].alias("right"))
        .distinct()
    )


def _links(pairs: DataFrame, segments: DataFrame, least: Fraction) -> DataFrame:
    """Sum the per-fragment overlaps and return the `pairs` with Jaccard similarity >= `least`."""

    def alias_segments(side: str) -> DataFrame:
        column_mapping = {"text_id": side, "size": f"{side}_size", "set": f"{side}_set"}
        return segments.withColumnsRenamed(column_mapping)

    partial_overlap = F.size(F.array_intersect("left_set", "right_set"))
    union_size = F.col("left_size") + F.col("right_size") - F.col("overlap")
    return (
        join_lookup(
            pairs.join(alias_segments("left"), "left"),
            alias_segments("right"),
            ["right", "fragment"],
            "inner",
        )
        .groupBy("left", "right", "left_size", "right_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(_meets_threshold(F.col("overlap"), least, union_size))
        .select("left", "right", (F.col("overlap") / union_size).alias("jaccard"))
    )


def _meets_threshold(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count.cast("long") * min_ratio.denominator >= total * min_ratio.numerator


def _build_shingle_sets(
    column: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, text index) pairs as two arrays, sorted by hash."""
    texts = Texts.of(column).ascii_lower()
    words = texts.words(texts.as_array(_IS_WORD_BYTE))
    text_idx = words.text_numbers()
    words_left = words.offsets[text_idx + 1] - np.arange(len(words))
    hashes = np.append(words.hashes(), np.zeros(shingle_words, np.uint64))
    shingles = np.zeros(len(words), np.uint64)
    for offset in range(shingle_words):
        shingles = combine_hashes(
            shingles, hashes[offset : offset + len(words)] * (words_left > offset)
        )
    is_complete = (words_left >= shingle_words) | is_run_start(text_idx)
    shingles = shingles[is_complete]
    text_idx = text_idx[is_complete]

    order = np.argsort(shingles)
    shingles = shingles[order]
    packed_pairs = np.sort(np.cumsum(is_run_start(shingles)) << 32 | text_idx[order])
    is_first = is_run_start(packed_pairs)
    return shingles[is_first], packed_pairs[is_first] & 0xFFFFFFFF


def _count_distinct_shingles(shingle_words: int, column: pa.Array) -> pa.Array:
    return pa.array(
        np.bincount(
            _build_shingle_sets(column, shingle_words)[1], minlength=len(column)
        )
    )


def _partition_shingles(
    shingle_words: int, fragments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and fragment, containing the batch's segments in that fragment.

    Two occurrences are enough to show that a shingle is shared. Further occurrences, in the same
    batch or while the shingle remains in the task's cache, get a negative fragment id so that
    frequent shingles do not skew a fragment.
    """
    # Initialize each slot with a value that maps to a different slot, so it cannot cause a hit.
    shared_cache = np.arange(1, _SHARED_CACHE_SLOTS + 1, dtype=np.uint64)
    for batch in rebatch_by_bytes(batches, "text"):
        shingles, text_idx = _build_shingle_sets(batch["text"], shingle_words)
        text_ids = batch["text_id"].to_numpy()
        fragment = ((shingles >> 32) * fragments >> 32).view(np.int64)
        is_known_shared = shared_cache[shingles % _SHARED_CACHE_SLOTS] == shingles
        is_known_shared[2:] |= shingles[2:] == shingles[:-2]
        fragment[is_known_shared] = -1 - text_ids[0]
        shared_shingles = shingles[~is_run_start(shingles)]
        shared_cache[shared_shingles % _SHARED_CACHE_SLOTS] = shared_shingles

        order = np.argsort(np.maximum(fragment, -1) << 32 | text_idx)
        fragment_ids, sizes = count_values(fragment)
        yield pa.record_batch(
            {
                "fragment": fragment_ids,
                "shingles": make_list_array(sizes, shingles[order].view(np.int64)),
                "holders": make_list_array(sizes, text_ids[text_idx[order]]),
            }
        )


def _find_shared_in_fragment(segments: pa.Table) -> pa.Table:
    shingles, text_ids = (
        pc.list_flatten(segments[c]).to_numpy() for c in ("shingles", "holders")
    )
    order = np.argsort(shingles)
    if segments["fragment"][0].as_py() >= 0:
        is_first = is_run_start(shingles[order])
        order = order[~(is_first & np.append(is_first[1:], True))]
    return pa.table({"text_id": text_ids[order], "shingle": shingles[order]})
