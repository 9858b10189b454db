"""Test shard assignment against a row-by-row consistent hashing reference."""

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import column, make_documents
from tests.support import values
from tillwatch.llm import queries
from tillwatch.llm.sharding import assign_shards, write_shards


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert sorted(assignments) == [
        (s, slot) for s in range(num_shards) for slot in range(sizes[s])
    ]


def numbered(spark, num_rows):
    return spark.range(num_rows).toDF("doc_id")


def test_full_shard_overflows_to_next_available_node_on_hash_ring(spark):
    def ring_position(*columns):
        return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(0)), 2)

    nodes_df = spark.range(4).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(4)))
    )
    ring = sorted(values(nodes_df, ring_position("shard", "id"), "shard"))
    docs_df = numbered(spark, 500).withColumn("position", ring_position("doc_id"))
    pending = values(docs_df.orderBy(F.xxhash64("position")))
    expected, sizes = [], Counter()
    while pending:
        available_nodes = [n for n in ring if sizes[n[1]] < 100]
        candidates = pending
        pending = []
        for doc_id, start in candidates:
            _, shard = available_nodes[
                bisect_left(available_nodes, (start,)) % len(available_nodes)
            ]
            if sizes[shard] < 100:
                expected.append((doc_id, shard, sizes[shard]))
                sizes[shard] += 1
            else:
                pending.append((doc_id, start))
    assigned_df = assign_shards(numbered(spark, 500), 5, virtual_nodes=4)
    assert sorted(values(assigned_df)) == sorted(expected)


def test_adding_shard_reassigns_few_rows(spark):
    before, after = (
        dict(
            values(
                assign_shards(numbered(spark, 20_000), num_shards), "doc_id", "shard"
            )
        )
        for num_shards in (8, 9)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 1.5 * 20_000 / 9


def test_adding_shard_with_slack_reassigns_rows_only_to_new_shard(spark):
    before, after = (
        dict(
            values(
                assign_shards(numbered(spark, 5000), num_shards, slack=0.25),
                "doc_id",
                "shard",
            )
        )
        for num_shards in (8, 9)
    )
    assert {after[doc_id] for doc_id in before if before[doc_id] != after[doc_id]} == {
        8
    }


def test_hot_key_respects_shard_capacity_with_slack(spark):
    assigned_df = assign_shards(
        make_documents(spark, [None] * 400, [7] * 400), 4, slack=0.25
    )
    assert sorted(Counter(values(assigned_df, "shard")).values()) == [25, 125, 125, 125]


@pytest.mark.parametrize(
    "ids", [[None] * 150 + [7] * 150 + list(range(101)), [1, 2, 3]]
)
def test_handles_hot_keys_duplicates_and_fewer_rows_than_shards(strained_spark, ids):
    assigned_df = assign_shards(
        make_documents(strained_spark, [None] * len(ids), ids), 4
    )
    assert Counter(values(assigned_df, "doc_id")) == Counter(ids)
    assert_balanced_and_contiguous(values(assigned_df, "shard", "slot"), 4)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(numbered(spark, 100), 2), str(tmp_path / "out"), rows_per_file=30
    )
    part_df = spark.read.parquet(str(tmp_path / "out" / "shard=1" / "part=1"))
    assert values(part_df, "slot") == list(range(30, 50))


def test_document_shards_job_end_to_end(spark, usual_data):
    rows = sorted(values(queries.document_shards(spark, usual_data)))
    texts = [text.encode() for text in column(usual_data, "documents", "text")]
    assert [row[1:4] for row in rows] == [
        (len(t) + 1, zlib.crc32(t), "rows") for t in texts
    ]
    assert_balanced_and_contiguous([row[4:6] for row in rows], 8)
    text_shard_pairs = {(text, row[4]) for text, row in zip(texts, rows, strict=True)}
    assert len(text_shard_pairs) - len(set(texts)) < 8
