"""Tests for near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpora import make_documents, prose, reference_components, words
from tests.support import values
from tillwatch.llm import jaccard_join
from tillwatch.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)


def brute_force_jaccard(texts, shingle_size, threshold):
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and len(shingles[a] & shingles[b])
        >= Fraction(str(threshold)) * len(shingles[a] | shingles[b])
    ]
    return shingles, pairs


def make_small_vocabulary_texts():
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(24)]
    return [" ".join(rng.sample(vocabulary, rng.randint(3, 12))) for _ in range(500)]


def assert_matches_brute_force(spark, texts, shingle_size=5, threshold=0.75):
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), shingle_size, threshold
    ).orderBy("doc_id")
    actual = values(groups_df, "n_shingles", "component_id")
    shingles, pairs = brute_force_jaccard(texts, shingle_size, threshold)
    assert actual == list(
        zip(map(len, shingles), reference_components(len(shingles), pairs), strict=True)
    )
    return [component_id for _, component_id in actual]


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    at_threshold = words(1, 20)
    below_threshold = words(2, 20)
    chain_words = words(3, 200)
    texts = [
        *(" ".join(at_threshold), " ".join(at_threshold[:16])),
        *(" ".join(below_threshold), " ".join(below_threshold[:15])),
        *(" ".join(chain_words[shift : shift + 100]) for shift in (0, 30, 10, 20)),
        *("Two Words", " two\t\x0bwords\n", "two words", "É", "é"),
        *(None, None, "", " \n", "again " * 50, "again " * 5),
        *(prose(4, 50_000), prose(4, 49_000)),
    ]
    assert assert_matches_brute_force(spark, texts)[:15] == [
        0,
        0,
        2,
        3,
        4,
        4,
        4,
        4,
        8,
        8,
        10,
        11,
        12,
        13,
        14,
    ]


@pytest.mark.parametrize("threshold", [0.6, 0.75])
def test_finds_components_without_a_hub_document(strained_spark, threshold):
    texts = make_small_vocabulary_texts()
    assert (
        30
        < len(set(assert_matches_brute_force(strained_spark, texts, 1, threshold)))
        < 500
    )


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_similar_pairs_are_unique_and_exclude_exact_duplicates(spark, threshold):
    texts = list(dict.fromkeys(make_small_vocabulary_texts()))
    shingles, pairs = brute_force_jaccard(texts, 1, threshold)
    expected = [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in pairs
    ]
    assert (
        sorted(
            values(find_similar_pairs(make_documents(spark, texts * 2), 1, threshold))
        )
        == expected
    )


def test_large_near_duplicate_group_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    base = words(0, 120)
    texts = [
        " ".join([*base[: n % 120], f"edit{n}", *base[n % 120 + 1 :]])
        for n in range(600)
    ]
    assert set(
        values(near_duplicate_groups(make_documents(spark, texts)), "component_id")
    ) == {0}
    assert sum(pair_counts) < 10 * len(texts)


def test_frequent_shingle_is_emitted_only_twice_per_task():
    texts = pa.table(
        {"text_id": range(90), "text": [f"common own{n}" for n in range(90)]}
    )
    partitioned = pa.Table.from_batches(
        jaccard_join._partition_shingles(1, 4, texts.to_batches(30))
    )
    emitted_counts = [
        len(row["shingles"]) for row in partitioned.to_pylist() if row["fragment"] >= 0
    ]
    assert sum(emitted_counts) == 90 + 2
    assert sum(map(len, partitioned["holders"].to_pylist())) == 2 * 90


def test_deduplication_keeps_one_row_per_group(spark):
    texts = [
        prose(1),
        prose(1),
        prose(1) + " end",
        prose(2),
        prose(2) + " end",
        "",
        "",
        None,
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents(spark, texts, [7, 7, None, None, None, 1, 1, 2])
    )
    assert sorted(values(deduplicated_df, "doc_id"), key=str) == [1, 1, 2, 7, None]


def test_link_counts_include_exact_duplicates_and_exclude_empty_texts(spark):
    base_texts = make_small_vocabulary_texts()[:200]
    texts = [*base_texts, *base_texts[:50], *base_texts[:10], None, None, "", " "]
    _, pairs = brute_force_jaccard(texts, 1, 0.5)
    docs_df = make_documents(spark, texts).withColumnRenamed("n_chars", "n_links")
    counts_df = jaccard_join.count_links(
        docs_df.withColumnRenamed("lang", "count"), 1, 0.5
    )
    expected = [sum(doc_id in pair for pair in pairs) for doc_id in range(len(texts))]
    assert values(counts_df.orderBy("doc_id"), "n_links") == expected
