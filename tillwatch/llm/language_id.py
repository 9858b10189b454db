"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification". A word
in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its longest known n-grams. Unseen features get a fixed low frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    hash_spans,
    sizes_to_offsets,
    ragged_indices,
    splitmix64,
)
from tillwatch.llm.tables import workspace
from tillwatch.llm.texts import SLICE_BYTES, Texts, Words, rebatch_by_bytes, per_text
from tillwatch.operators.joins import join_lookup
from tillwatch.sizing import broadcast_if_small

UNDETERMINED = "und"

_WHOLE_WORD = 0
_UNSEEN_PROBABILITY = 1e-7
_ENTRY_FIELDS = ("features", "language", "gain")

# Each distinct word is processed once per slice, so larger slices reduce repeated work.
_WORD_SLICE_BYTES = 2 * SLICE_BYTES


@dataclass(frozen=True)
class LanguageModel:
    """A model stored as parallel arrays of `features` (ascending), `language` index and `gain`.

    The gain is the log frequency relative to that of an unseen feature. The first of `languages`
    is the one with the most training text, which wins ties.
    """

    languages: list[str]
    longest_gram: int
    features: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of `lang_pred` and `score`, its probability given the whole text.

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no
        languages. Text containing only unseen letters is assigned the most common language.
        """
        predict_udf = per_text(
            self._identify, "lang_pred string, score double", _WORD_SLICE_BYTES
        )
        return predict_udf(F.make_valid_utf8(text))

    def _identify(self, column: pa.Array) -> pa.Array:
        words = _tokenize_words(column)
        lang_idx = np.full(len(column), len(self.languages))
        score = np.zeros(len(column))
        if self.languages and len(words):
            has_letters = words.per_text() > 0
            logits = self._text_scores(words)[has_letters]
            lang_idx[has_letters] = logits.argmax(axis=1)
            score[has_letters] = 1 / np.exp(
                logits - logits.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])

    def _text_scores(self, words: Words) -> np.ndarray:
        """Return a score matrix with one row per text and one column per language."""
        encoded = words.to_arrow().dictionary_encode()
        text_idx = words.text_numbers()
        codes = encoded.indices.to_numpy().astype(np.intp)
        num_texts = len(words.offsets) - 1
        scores = self._word_scores(encoded.dictionary)
        return np.column_stack(
            [np.bincount(text_idx, row[codes], num_texts) for row in scores]
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(words)))
        feature_index, entry_offsets = self._index
        unscored = np.arange(len(words))
        for order in (_WHOLE_WORD, *range(self.longest_gram, 0, -1)):
            word_idx, features = _extract_features(words.take(unscored), order)
            feature_idx = feature_index.get_indexer(features)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            hit_counts = np.bincount(word_idx, minlength=len(unscored))
            hit, pos = ragged_indices(
                entry_offsets[feature_idx + 1] - entry_offsets[feature_idx]
            )
            entry = entry_offsets[feature_idx[hit]] + pos
            entry_word_idx = word_idx[hit]
            flat_idx = self.language[entry] * len(words) + unscored[entry_word_idx]
            np.add.at(
                scores.reshape(-1),
                flat_idx,
                self.gain[entry] / hit_counts[entry_word_idx],
            )
            unscored = unscored[hit_counts == 0]
        return scores

    @cached_property
    def _index(self) -> tuple[pd.Index, np.ndarray]:
        unique_features, entry_counts = np.unique(self.features, return_counts=True)
        return pd.Index(unique_features), sizes_to_offsets(entry_counts)


def train_language_model(
    documents: DataFrame, longest_gram: int = 4, max_entries: int = 4_000_000
) -> LanguageModel:
    """Train a model by counting the words and character n-grams in `text` for each `lang`.

    The model is sent to every task, so its size is capped at `max_entries`: each language's words
    and n-grams of each length are pruned at the relative frequency that guarantees this bound.
    Pruned words fall back to n-gram scoring. Rows with a null text or language are ignored, and
    duplicate rows are counted every time they occur.
    """
    labelled = documents.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    with workspace(documents.sparkSession) as store:
        counts = store(
            labelled.mapInArrow(_count_words, "lang string, word binary, count long")
            .groupBy("lang", "word")
            .agg(F.sum("count").alias("count"))
            .mapInArrow(
                partial(_count_features, longest_gram),
                "lang string, order long, feature long, count long",
            )
            .groupBy("lang", "order", "feature")
            .agg(F.sum("count").alias("count"))
        )
        totals = store(
            counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
        )
        freq = F.col("count") / F.col("total")
        entries = (
            join_lookup(counts, broadcast_if_small(totals), ["lang", "order"])
            .where(freq >= max(totals.count() / max_entries, _UNSEEN_PROBABILITY))
            .select(
                "feature",
                "lang",
                F.log(freq / _UNSEEN_PROBABILITY).alias("gain"),
                "total",
            )
            .toArrow()
            .sort_by([("feature", "ascending"), ("lang", "ascending")])
        )
    sorted_by_total = entries.sort_by([("total", "descending"), ("lang", "ascending")])
    languages = pc.unique(sorted_by_total["lang"])
    return LanguageModel(
        languages.to_pylist(),
        longest_gram,
        entries["feature"].to_numpy(),
        pc.index_in(entries["lang"], languages).to_numpy().astype(np.int64),
        entries["gain"].to_numpy(),
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new Parquet directory for reuse on unlabelled corpora."""
    row = {name: [getattr(model, name)] for name in ("longest_gram", *_ENTRY_FIELDS)}
    languages = pa.array([model.languages], pa.list_(pa.string()))
    spark.createDataFrame(pa.table({"languages": languages, **row})).write.parquet(path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_language_model`."""
    saved = spark.read.parquet(path).toArrow()
    entries = (saved[name][0].values.to_numpy() for name in _ENTRY_FIELDS)
    return LanguageModel(
        saved["languages"][0].as_py(), saved["longest_gram"][0].as_py(), *entries
    )


def _tokenize_words(column: pa.Array) -> Words:
    """Lowercase each text and split it into runs of Unicode letters."""
    texts = Texts.of(pc.utf8_lower(column))
    is_letter = np.strings.isalpha(
        np.frombuffer(texts.data.decode().encode("utf-32-le"), "<U1")
    )
    return texts.words(
        is_letter[np.cumsum(_is_utf8_char_start(texts), dtype=np.int32) - 1]
    )


def _is_utf8_char_start(texts: Texts) -> np.ndarray:
    return texts.as_array() & 0xC0 != 0x80


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each whole word, or each n-gram of `order` characters.

    For orders of 2 or more, words are padded with a space on each side to mark their boundaries.
    """
    if order == _WHOLE_WORD:
        texts = Texts.of(words)
        hashes = splitmix64(
            hash_spans(texts.data, texts.offsets[:-1], texts.offsets[1:])
        )
        return np.arange(len(words)), hashes.view(np.int64)
    padding = b" " if order > 1 else b""
    padded = Texts.of(pc.binary_join_element_wise(padding, words, padding, b""))
    char_offsets = np.append(
        np.flatnonzero(_is_utf8_char_start(padded)), len(padded.data)
    )
    word_starts = np.searchsorted(char_offsets, padded.offsets)
    word_idx, pos = ragged_indices(np.maximum(np.diff(word_starts) - order + 1, 0))
    start = word_starts[word_idx] + pos
    return word_idx, hash_spans(
        padded.data, char_offsets[start], char_offsets[start + order]
    ).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", _WORD_SLICE_BYTES):
        words = _tokenize_words(batch["text"])
        keys = {
            "lang": batch["lang"].take(words.text_numbers()),
            "word": words.to_arrow(),
        }
        yield from _sum_counts(keys, np.ones(len(words), np.int64))


def _count_features(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "word"):
        for order in range(longest + 1):
            word_idx, features = _extract_features(batch["word"], order)
            keys = {
                "lang": batch["lang"].take(word_idx),
                "order": np.full(len(word_idx), order),
                "feature": features,
            }
            yield from _sum_counts(keys, batch["count"].take(word_idx))


def _sum_counts(keys: dict, counts: np.ndarray | pa.Array) -> list[pa.RecordBatch]:
    groups = pa.table({**keys, "count": counts}).group_by(list(keys), use_threads=False)
    totals = groups.aggregate([("count", "sum")]).select([*keys, "count_sum"])
    return totals.rename_columns([*keys, "count"]).to_batches()
