"""Pack documents into training sequences, keeping similar documents adjacent.

Each token id is hashed to a low-dimensional vector, and a document is embedded as the normalized
sum of its token vectors, a random projection of its token counts. Documents are range-sorted along
a Hilbert curve through that space, concatenated, and split into sequences.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import sizes_to_offsets, ragged_indices, splitmix64
from tillwatch.llm.hilbert import hilbert_keys
from tillwatch.llm.ordering import add_prefix_sum
from tillwatch.llm.tables import materialize, workspace
from tillwatch.llm.texts import SLICE_BYTES, Texts, rebatch_by_bytes, per_text
from tillwatch.llm.tokenizing import TextEncoder
from tillwatch.sizing import with_join_hint

_DIMENSIONS, _BITS_PER_DIMENSION = 4, 15
_ID_TYPE = np.dtype("<u4")
_ENCODED_SCHEMA = "ids binary, tokens long, curve_key long"
_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    curve_key long, ids binary"""


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces at sequence boundaries.

    Each piece covers `length` tokens from `start` in a document of `doc_tokens` tokens, placed at
    `offset` in sequence `sequence_id`. `ids` holds the token ids as little-endian uint32 values.
    Only the last sequence can be short. `curve_key` is the document's Hilbert curve index.

    Null text is treated as empty and yields only `end_id`. Every row is packed, even duplicates and
    rows with a null `doc_id`. Ties on `curve_key` are broken by id. Other columns are dropped.
    """
    encoder = TextEncoder(tokenizer_file)
    if sequence_length < 1 or not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(
            "Expected a positive sequence length and an end id of the vocabulary."
        )
    encode_udf = per_text(
        partial(_encode, encoder, end_id), _ENCODED_SCHEMA, 4 * SLICE_BYTES
    )
    encoded = materialize(
        documents.select(
            F.col("doc_id").cast("long"),
            encode_udf(F.make_valid_utf8("text")).alias("encoded"),
        ).select("doc_id", "encoded.*", F.monotonically_increasing_id().alias("number"))
    )
    with workspace(documents.sparkSession) as store:
        order_by = ["curve_key", "doc_id", "number"]
        with_offsets = add_prefix_sum(
            encoded.drop("ids"), [], order_by, F.col("tokens"), store
        )
        doc_offsets = materialize(with_offsets.select("number", "before"))
    # The offsets table has one row per document, so never broadcast it.
    return encoded.join(
        with_join_hint(doc_offsets, broadcast=False), "number"
    ).mapInArrow(
        partial(_split_into_pieces, encoder.id_type, sequence_length), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return the `ids`, non-padding `tokens` count and ordered `documents` per `sequence_id`.

    A short sequence is padded to `sequence_length`, unless its length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        sequence_length
    )
    padding = F.lit(np.array(pad_id, _ID_TYPE).tobytes())
    return grouped.select(
        "sequence_id",
        F.rpad(ids, (length * _ID_TYPE.itemsize).cast("int"), padding).alias("ids"),
        "tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("documents"),
    )


def _encode(encoder: TextEncoder, end_id: int, column: pa.Array) -> pa.Array:
    ids, offsets = encoder.encode(column)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    encoded = {
        "ids": Texts(ids.tobytes(), offsets * ids.itemsize).to_arrow(),
        "tokens": np.diff(offsets),
        "curve_key": _compute_hilbert_keys(ids, offsets, encoder.vocabulary_size),
    }
    return pa.record_batch(encoded).to_struct_array()


def _compute_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, vocabulary_size: int
) -> np.ndarray:
    projection = (
        splitmix64(np.arange(vocabulary_size))
        .view(np.int8)
        .reshape(-1, 8)
        .T[:_DIMENSIONS]
    )
    sums = [
        np.add.reduceat(axis.take(ids), offsets[:-1], dtype=np.int64)
        for axis in projection
    ]
    embeddings = np.column_stack(sums).astype(float)
    embeddings /= np.maximum(np.linalg.norm(embeddings, axis=1, keepdims=True), 1)
    quantized = np.rint((embeddings + 1) / 2 * (2**_BITS_PER_DIMENSION - 1))
    return hilbert_keys(quantized, _BITS_PER_DIMENSION)


def _split_into_pieces(
    id_type: np.dtype, sequence_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "ids"):
        doc_start = batch["before"].to_numpy()
        tokens = batch["tokens"].to_numpy()
        doc_idx, piece_idx = ragged_indices(
            (doc_start % sequence_length + tokens - 1) // sequence_length + 1
        )
        doc_start = doc_start[doc_idx]
        tokens = tokens[doc_idx]
        sequence_id = doc_start // sequence_length + piece_idx
        piece_start = np.maximum(doc_start, sequence_id * sequence_length)
        length = (
            np.minimum(doc_start + tokens, (sequence_id + 1) * sequence_length)
            - piece_start
        )
        ids = np.frombuffer(Texts.of(batch["ids"]).data, id_type).astype(_ID_TYPE)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": piece_start - doc_start,
                "length": length,
                "doc_tokens": tokens,
                "sequence_id": sequence_id,
                "offset": piece_start % sequence_length,
                "curve_key": batch["curve_key"].take(doc_idx),
                "ids": Texts(
                    ids.tobytes(), sizes_to_offsets(length) * ids.itemsize
                ).to_arrow(),
            }
        )
