"""Tests that sequence packing preserves all tokens and keeps similar documents adjacent."""

import os
import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import column, make_documents, prose
from tests.support import values
from tillwatch.llm import queries, tokenizing
from tillwatch.llm.hilbert import hilbert_keys
from tillwatch.llm.packing import assemble_sequences, pack_documents
from tillwatch.llm.tokenizing import TextEncoder

TOKENIZER_FILE = queries.default_tokenizer_file()
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.!7é猫—\0",
    "  ",
    "a",
    "the",
    "'s",
    "ll",
    "Word",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(TOKENIZER_FILE)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_trailing_whitespace_is_encoded_independently_of_next_text(encoder, plain_ids):
    texts = ["\n\n", "0", "the end\n\n", None, "", "Word"]
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_encoding_is_correct_after_chunk_cache_reset(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    for seed in range(4):
        assert encode_texts(encoder, [prose(seed)]) == [plain_ids(prose(seed))]


def test_other_tokenizer_types_fall_back_to_unchunked_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "It's  A\ntest."
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(TextEncoder(path), [text]) == [expected]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sequences_concatenate_all_documents_in_hilbert_order(
    strained_spark, plain_ids
):
    texts = [
        *(prose(n, n) for n in range(30)),
        None,
        prose(0, 20_000),
        "<|endoftext|>",
        "a",
        "a",
    ]
    docs_df = make_documents(strained_spark, texts, [*range(33), None, None])
    pieces_df = pack_documents(docs_df, TOKENIZER_FILE, sequence_length=50)
    first_pieces_df = pieces_df.filter("start = 0").orderBy("sequence_id", "offset")
    doc_order = values(first_pieces_df, "curve_key", "doc_id")
    assert len(doc_order) == len(texts)
    assert [key for key, _ in doc_order] == sorted(key for key, _ in doc_order)

    ordered_texts = [texts[-1 if doc_id is None else doc_id] for _, doc_id in doc_order]
    expected = [token for text in ordered_texts for token in [*plain_ids(text), 0]]
    sequences = values(
        assemble_sequences(pieces_df, 50, pad_id=9).orderBy("sequence_id"), "ids"
    )
    assert {len(ids) for ids in sequences[:-1]} == {200}
    assert (
        np.frombuffer(b"".join(sequences), "<u4")[: len(expected)].tolist() == expected
    )


@pytest.mark.parametrize(
    ("text", "ids"), [("a b", [64, 275, 0, *[9] * 5]), ("a", [64, 0])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, text, ids):
    pieces_df = pack_documents(
        make_documents(spark, [text]), TOKENIZER_FILE, sequence_length=8
    )
    (packed,) = values(assemble_sequences(pieces_df, 8, pad_id=9), "ids")
    assert np.frombuffer(packed, "<u4").tolist() == ids


def test_packed_pieces_end_to_end(spark, usual_data, plain_ids):
    token_ids = [
        [*plain_ids(text), 0] for text in column(usual_data, "documents", "text")
    ]
    pieces = values(
        queries.packed_pieces(spark, usual_data).orderBy("sequence_id", "offset")
    )
    consumed_by_doc, position = defaultdict(int), 0
    for doc_id, start, length, checksum, num_tokens, sequence_id, offset in pieces:
        assert (start, num_tokens) == (consumed_by_doc[doc_id], len(token_ids[doc_id]))
        assert (sequence_id, offset) == divmod(position, 1024)
        assert 0 < length <= 1024 - offset
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        consumed_by_doc[doc_id] += length
        position += length
    assert consumed_by_doc == dict(enumerate(map(len, token_ids)))

    languages = column(usual_data, "documents", "lang")
    assert (
        np.mean([languages[a] == languages[b] for a, b in pairwise(consumed_by_doc)])
        > 0.7
    )
