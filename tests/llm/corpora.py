"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, FloatType

from tests.support import make_dataframe
from tillwatch.schemas import INT, LONG, STRING, make_schema

DOCUMENT_SCHEMA = make_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
EMBEDDING_SCHEMA = make_schema(vec_id=LONG, embedding=ArrayType(FloatType()), label=INT)
LABEL_SCHEMA = make_schema(doc_id=LONG, quality=INT)

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sta", "é", "ßo", "vin", "dor", "th", "el")


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, count=60):
    return " ".join(words(seed, count))


def make_documents(spark, texts, ids=None, partitions=3):
    """Build a repartitioned documents DataFrame. If `ids` is omitted, IDs count up from 0."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    return make_dataframe(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def column(data_dir, table, column_name):
    return pq.read_table(Path(data_dir, f"{table}.parquet"))[column_name].to_pylist()


def reference_components(count, edges):
    """Return the smallest node ID in the connected component of each of the `count` nodes."""
    component_ids = list(range(count))
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
