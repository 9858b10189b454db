"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Based on McMahan et al., "Ad Click Prediction: a View from the Trenches". Training is distributed by
iterative parameter mixing: in each epoch, every shard runs online updates from the same initial
state, and Spark averages the results. Only this fixed-size state is collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import combine_hashes, count_values, splitmix64
from tillwatch.llm.tables import workspace
from tillwatch.llm.texts import (
    Texts,
    make_byte_table,
    is_alphanumeric,
    make_list_array,
    per_text,
)

_BIAS_INDEX = 0
_FEATURE_SLICE_BYTES = 2**18


def _classify_byte(byte: bytes) -> int:
    return 0 if byte.isspace() else 1 if is_alphanumeric(byte) else 2


def _get_char_shape(byte: bytes) -> int:
    if not is_alphanumeric(byte):
        return ord(byte)
    return ord("A" if byte.isupper() else "0" if byte.isdigit() else "a")


_TOKEN_KINDS = make_byte_table(_classify_byte)
_SHAPES = make_byte_table(_get_char_shape)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes texts into sparse vectors with 2**`bits` dimensions.

    Tokens are words and runs of symbols. N-grams of up to `longest_gram` tokens are built from both
    lowercased tokens and token shapes (first and last character class, and whether a recent token
    is repeated). Values are the square root of the relative frequency, to normalize for length.
    """

    bits: int = 18
    longest_gram: int = 2

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, feature, value) arrays sorted by text. Every text has a bias term."""
        keys = [np.arange(len(column)) << self.bits | _BIAS_INDEX]
        for text_idx, ngrams in self._grams(Texts.of(column)):
            features = (splitmix64(ngrams) >> (64 - self.bits)).view(np.int64)
            keys.append(text_idx << self.bits | np.maximum(features, _BIAS_INDEX + 1))
        unique_keys, counts = count_values(np.concatenate(keys))
        text_idx = unique_keys >> self.bits
        features = unique_keys & (2**self.bits - 1)
        values = np.sqrt(counts / np.bincount(text_idx, counts)[text_idx])
        return text_idx, features, np.where(features == _BIAS_INDEX, 1.0, values)

    def as_vectors(self, column: pa.Array) -> pa.Array:
        text_idx, features, values = self.of(column)
        sizes = np.bincount(text_idx)
        lists = [
            make_list_array(sizes, features.astype("i4")),
            make_list_array(sizes, values.astype("f4")),
        ]
        return pa.StructArray.from_arrays(lists, ["features", "values"])

    def _grams(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tokens = texts.ascii_lower().words(texts.as_array(_TOKEN_KINDS))
        text_idx = tokens.text_numbers()
        words = tokens.hashes()
        char_shapes = texts.as_array(_SHAPES)
        shapes = (
            char_shapes[tokens.starts].astype(np.uint64) << 8
            | char_shapes[tokens.ends - 1]
        )
        for lag in (1, 2):
            is_repeat = (words[lag:] == words[:-lag]) & (
                text_idx[lag:] == text_idx[:-lag]
            )
            shapes[lag:][is_repeat] |= 1 << 16
        for hashes in (words, shapes):
            ngrams = hashes
            yield text_idx, ngrams
            for offset in range(1, self.longest_gram):
                ngrams = combine_hashes(ngrams[:-1], hashes[offset:])
                in_same_text = text_idx[offset:] == text_idx[:-offset]
                yield text_idx[offset:][in_same_text], ngrams[in_same_text]


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal updates. Per feature, `z` sums adjusted gradients and `n` squared gradients."""

    alpha: float = 30.0
    beta: float = 3.0
    l1: float = 0.001
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularized weights, which are exactly zero where `abs(z) <= l1`."""
        numerator = np.clip(z, -self.l1, self.l1) - z
        return numerator / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: float
    ):
        """Update `state` (rows `z` and `n`) in place with one training example."""
        z, n = state[:, features]
        weights = self.weights(z, n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = new_n


@dataclass(frozen=True)
class QualityModel:
    features: FeatureHasher
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return P(label = 1) given the whole text. Null or empty text uses only the bias term."""
        return per_text(self._dot_products, "double", _FEATURE_SLICE_BYTES)(text)

    def _dot_products(self, column: pa.Array) -> pa.Array:
        text_idx, features, values = self.features.of(column)
        return pa.array(
            _sigmoid(np.bincount(text_idx, self.weights[features] * values))
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 4,
    shard_examples: int = 1_000,
    hasher: FeatureHasher = FeatureHasher(),
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Train a model to predict `quality` (0 or 1) from `text`, joining `labels` on `doc_id`.

    At most `max_examples` labelled documents are sampled by a hash of their id. Rows with a null
    id or label are ignored. Duplicate ids use the mean label and the lexicographically smallest
    text. With no training examples, every text scores 0.5.
    """
    vectorize_udf = per_text(
        hasher.as_vectors,
        "features array<int>, values array<float>",
        _FEATURE_SLICE_BYTES,
    )
    state = np.zeros((2, 2**hasher.bits))
    with workspace(documents.sparkSession) as store:
        sampled_labels = store(
            _sample_training_examples(documents, labels, max_examples)
        )
        num_shards = max(1, sampled_labels.count() // shard_examples)
        examples = store(
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .select("doc_id", "label", vectorize_udf("text").alias("vector"))
            .select("doc_id", "label", "vector.*")
        )
        for epoch in range(epochs):
            sort_key = F.xxhash64("doc_id", F.lit(epoch))
            summed_deltas = (
                examples.withColumns(
                    {"turn": sort_key, "shard": F.pmod(sort_key, F.lit(num_shards))}
                )
                .groupBy("shard")
                .applyInArrow(
                    _make_shard_trainer(optimizer, state),
                    "feature long, z double, n double",
                )
                .groupBy("feature")
                .agg(_deterministic_sum("z"), _deterministic_sum("n"))
                .toArrow()
            )
            updated_features, *deltas = (
                column.to_numpy() for column in summed_deltas.columns
            )
            state[:, updated_features] += np.array(deltas) / num_shards
    return QualityModel(hasher, optimizer.weights(*state))


def save_quality_model(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Write the model to a new Parquet directory for reuse on other corpora."""
    settings = {name: [value] for name, value in asdict(model.features).items()}
    spark.createDataFrame(
        pa.table({**settings, "weights": [model.weights]})
    ).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written by `save_quality_model`."""
    saved = spark.read.parquet(path).first().asDict()
    weights = np.array(saved.pop("weights"))
    return QualityModel(FeatureHasher(**saved), weights)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    return (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )


def _make_shard_trainer(
    optimizer: FtrlOptimizer, initial_state: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(examples: pa.Table) -> pa.Table:
        state, examples = initial_state.copy(), examples.sort_by("turn")
        columns = (examples[name] for name in ("features", "values", "label"))
        for features, values, label in zip(*columns, strict=True):
            optimizer.learn(
                state,
                features.values.to_numpy(),
                values.values.to_numpy(),
                label.as_py(),
            )
        updated_features = np.flatnonzero((state != initial_state).any(axis=0))
        delta_z, delta_n = (state - initial_state)[:, updated_features]
        return pa.table({"feature": updated_features, "z": delta_z, "n": delta_n})

    return train_shard


def _deterministic_sum(column: str) -> Column:
    """Sum in fixed point so the result is independent of row order and training is reproducible."""
    return (F.sum(F.rint(F.col(column) * 2**32).cast("long")) / 2**32).alias(column)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
