"""Tests for the quality classifier, including evaluation on held-out documents."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import LABEL_SCHEMA, make_documents, prose, words
from tests.support import values
from tillwatch.llm import queries
from tillwatch.llm.quality import FtrlOptimizer, train_quality_model
from tillwatch.session import create_literal_df


def junk(seed, count=60):
    """Generate deliberately corrupted synthetic text to use as a low-quality example."""
    return " ".join(f"{word.upper()}!!" for word in words(seed, count))


def test_ftrl_updates_match_hand_computed_values():
    optimizer = FtrlOptimizer(alpha=1, beta=1, l1=0.1, l2=0)
    state = np.zeros((2, 3))
    optimizer.learn(state, np.array([0, 1]), np.array([1.0, 0.1]), label=1)
    assert optimizer.weights(*state) == pytest.approx([0.4 / 1.5, 0, 0])
    optimizer.learn(state, np.array([0]), np.array([1.0]), label=0)
    gradient = 1 / (1 + math.exp(-0.4 / 1.5))
    squared_gradient_sum = 0.25 + gradient**2
    z = -0.5 + gradient - (math.sqrt(squared_gradient_sum) - 0.5) * 0.4 / 1.5
    assert state[:, 0] == pytest.approx([z, squared_gradient_sum])


def test_held_out_accuracy(spark, large_data):
    labels_df = queries.read_table(spark, large_data, "labels")
    eval_df = (
        queries.quality_scores(spark, large_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(values(eval_df.groupBy("quality").avg("predicted")))
    assert positive_rate_by_label[1] > 0.99
    assert positive_rate_by_label[0] < 0.05


def test_model_ignores_partitioning_and_dirty_rows_and_scores_full_text(spark):
    texts = [(junk if doc_id % 2 else prose)(doc_id) for doc_id in range(120)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(120)]
    dirty_labels = [*labels, *labels[:9], (None, 1), (3, None), (999, 0)]
    clean_model, dirty_model = (
        train_quality_model(
            docs_df,
            create_literal_df(spark, LABEL_SCHEMA, label_rows),
            shard_examples=40,
        )
        for docs_df, label_rows in (
            (make_documents(spark, texts, partitions=1), labels),
            (
                make_documents(
                    spark, [*texts, texts[0], "stray"], [*range(120), 0, None], 5
                ),
                dirty_labels,
            ),
        )
    )
    assert (clean_model.weights == dirty_model.weights).all()
    unseen_texts = [prose(-1), prose(-1, 2000) + " " + junk(-2, 100_000), "", None]
    clean_score, corrupted_score, empty_score, null_score = values(
        make_documents(spark, unseen_texts).orderBy("doc_id"), clean_model.score()
    )
    assert corrupted_score < 0.3 < clean_score
    assert 0 < empty_score == null_score < 1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs_df = make_documents(spark, [prose(seed) for seed in range(40)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out_df = docs_df.filter("crc32(string(doc_id)) % 5 = 0").withColumn(
        "quality", F.lit(0)
    )
    held_out_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores_df = queries.quality_scores(spark, str(tmp_path))
    assert set(values(scores_df, "held_out", "score")) == {(True, 0.5), (False, 0.5)}
