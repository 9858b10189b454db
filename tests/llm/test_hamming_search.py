"""Tests for top-k Hamming search over binary codes against a brute-force reference."""

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import EMBEDDING_SCHEMA
from tests.support import make_dataframe, values
from tillwatch.llm import hamming_search
from tillwatch.llm.hamming_search import MultiIndex, find_nearest_codes, binary_quantize
from tillwatch.schemas import BINARY, LONG, make_schema
from tillwatch.session import create_literal_df

CODE_SCHEMA = make_schema(vec_id=LONG, code=BINARY)


def brute_force_knn(query, corpus, k):
    distances = (
        ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), vec_id)
        for vec_id, code in set(corpus)
        if vec_id is not None and code and len(code) == len(query)
    )
    return sorted(distances)[:k]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0),
    st.sampled_from([1, 3, 8, 17]),
    st.integers(1, 300),
    st.integers(1, 9),
)
def test_index_matches_brute_force_across_code_lengths(
    seed, code_length, corpus_size, k
):
    codes = np.random.default_rng(seed).integers(
        256, size=(corpus_size + 5, code_length), dtype=np.uint8
    )
    corpus = list(enumerate(map(bytes, codes[:corpus_size])))
    results = MultiIndex(codes[:corpus_size]).search(codes[-8:], k)
    for query, hits in zip(codes[-8:], results, strict=True):
        assert [divmod(int(hit), 2**32) for hit in hits] == brute_force_knn(
            bytes(query), corpus, k
        )


def test_search_verifies_few_candidates_for_close_neighbours(monkeypatch):
    candidate_counts = []
    original_keep_best = hamming_search._keep_best

    def keep_best_spy(top_k, query, candidates):
        candidate_counts.append(len(candidates))
        original_keep_best(top_k, query, candidates)

    monkeypatch.setattr(hamming_search, "_keep_best", keep_best_spy)
    codes = np.random.default_rng(0).integers(256, size=(50_000, 8), dtype=np.uint8)
    results = MultiIndex(codes).search(
        codes[:20] ^ np.uint8([1, 0, 2, 0, 4, 0, 8, 16]), 1
    )
    assert results.ravel().tolist() == [5 << 32 | row for row in range(20)]
    assert sum(candidate_counts) < 20 * len(codes) / 500


def test_sharded_search_handles_ties_skew_and_invalid_rows(strained_spark):
    rng = random.Random(0)
    corpus = [
        (n, b"\x0f\xf0" if n % 3 == 0 else rng.randbytes(2)) for n in range(-20, 600)
    ]
    corpus += [corpus[1], (700, None), (701, b""), (None, b"\x00\x00")]
    corpus += [(702, b"abc"), (703, b"abd")]
    query_rows = [
        *corpus[:40],
        *corpus[-6:],
        (900, b"\xff\xff"),
        (901, b"none like it"),
    ]
    input_dfs = (
        create_literal_df(strained_spark, CODE_SCHEMA, rows)
        for rows in (query_rows, corpus)
    )
    expected = [
        (query_id, rank, vec_id, distance)
        for query_id, code in set(query_rows)
        if query_id is not None and code
        for rank, (distance, vec_id) in enumerate(brute_force_knn(code, corpus, 4), 1)
    ]
    result_df = find_nearest_codes(*input_dfs, k=4, shard_codes=100, block_queries=10)
    assert sorted(values(result_df)) == sorted(expected)


def test_binary_quantize_packs_sign_bits(spark):
    vectors = [[1, -1, 0, 2, 2, -3, -3, 1, 5], [-1], None, [], [1, None], [math.nan]]
    df = make_dataframe(
        spark, EMBEDDING_SCHEMA, [{"embedding": vector} for vector in vectors]
    )
    assert values(df, binary_quantize(F.col("embedding"))) == [
        b"\x99\x80",
        b"\x00",
        *[None] * 4,
    ]
