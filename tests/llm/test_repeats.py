"""Test repeated passage removal against a brute-force sliding-window count."""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import column, make_documents, prose
from tests.support import values
from tillwatch.llm import queries
from tillwatch.llm.repeats import remove_repeats, deduplicate_passages
from tillwatch.llm.suffix_sort import Suffixes, sort_suffixes


def brute_force_remove_repeats(texts, length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + length]
        for text in encoded_texts
        for i in range(len(text) - length + 1)
    )
    for text in encoded_texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield spans, bytes(
            byte for byte, removed in zip(text, mask, strict=True) if not removed
        )


def assert_matches_brute_force(spark, texts, length, **options):
    result_df = remove_repeats(make_documents(spark, texts), length, **options).orderBy(
        "doc_id"
    )
    assert values(result_df, "removed", "kept") == list(
        brute_force_remove_repeats(texts, length)
    )


def build_suffixes(text):
    starts = np.arange(len(text))
    return Suffixes(np.frombuffer(text, np.uint8), starts, len(text) - starts)


@given(st.lists(st.sampled_from(b"\0ab"), max_size=70).map(bytes))
def test_sort_suffixes_returns_suffix_array(text):
    order, _ = sort_suffixes(build_suffixes(text), np.array([len(text)]))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])


def test_sort_suffixes_detects_hash_collision_and_retries_with_next_base():
    text, sizes = b"baababbaabba", np.array([12])
    # With base 1, all anagrams hash to the same value.
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(build_suffixes(text), sizes, bases=[1])
    order, _ = sort_suffixes(build_suffixes(text), sizes, bases=[1, 1_000_003])
    assert order.tolist() == sorted(range(12), key=lambda start: text[start:])


def test_remove_repeats_handles_boundaries_overlaps_and_edge_cases(spark):
    at_threshold = prose(1).encode("ascii", "ignore").decode()[:200]
    pattern = "y" + "0123456789"[::-1]
    below_threshold = prose(2).encode("ascii", "ignore").decode()[:199]
    texts = [
        *(f"<{at_threshold}>{prose(3)}", f"{prose(4)}[{at_threshold}]"),
        *(f"<{below_threshold}>", f"[{below_threshold}]"),
        *(prose(5)[:150], prose(5)[150:300], prose(5)),
        *("a" * 200, "b" * 201, pattern * 50, prose(6) + "|" + prose(6)),
        *(prose(7), prose(7), "tiny", "tiny", "", None),
        prose(8, 60_000) + at_threshold,
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize(("length", "bucket_rows"), [(14, 8192), (20, 5), (1, 8192)])
def test_remove_repeats_matches_brute_force_on_two_letter_alphabet(
    spark, length, bucket_rows
):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(120)]
    assert_matches_brute_force(spark, [*texts, "abc"], length, bucket_rows=bucket_rows)


def test_skewed_buckets_are_split_over_multiple_passes(spark):
    line = prose("line", 20)
    passage = prose("passage", 50)
    texts = [
        f"{prose(n)} {line if n % 2 else passage} {prose(-n)}" for n in range(1, 80)
    ]
    assert_matches_brute_force(spark, texts, 200, bucket_rows=8)


def test_deduplicate_passages_returns_valid_utf8_and_drops_emptied_documents(spark):
    shared = prose("shared")
    texts = [f"one {shared}é", f"two:{shared}è", shared, "", None, prose(1)]
    deduplicated_df = deduplicate_passages(make_documents(spark, texts)).orderBy(
        "doc_id"
    )
    expected = [(0, "one "), (1, "two:"), (3, ""), (4, None), (5, prose(1))]
    assert values(deduplicated_df, "doc_id", "text") == expected


def test_repeated_passages_job_matches_brute_force(spark, usual_data):
    doc_ids, texts = (
        column(usual_data, "documents", name) for name in ("doc_id", "text")
    )
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, (spans, remaining) in zip(
            doc_ids,
            (len(text.encode()) for text in texts),
            brute_force_remove_repeats(texts, 200),
            strict=True,
        )
    ]
    assert sorted(values(queries.repeated_passages(spark, usual_data))) == sorted(
        expected
    )
