"""License scanning as an exact set-containment join between text blocks and templates.

The template vocabulary is sorted by corpus frequency, rarest first. A block is a candidate for a
template only if it contains one of the template's first few words (prefix filter), has enough
vocabulary words in total (length filter), and has enough remaining from that word onward
(positional filter). Candidates are verified by computing the exact overlap. Based on Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection".

The templates are serialized in the task closure, so no text is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import count_values, sizes_to_offsets, ragged_indices
from tillwatch.llm.license_templates import TEMPLATES, LicenseTemplate
from tillwatch.llm.tables import pack_row_struct
from tillwatch.llm.texts import (
    Texts,
    Words,
    make_byte_table,
    rebatch_by_bytes,
    is_alphanumeric,
    make_list_array,
    per_text,
)

_IS_WORD_BYTE = make_byte_table(is_alphanumeric)
_OUT_OF_VOCABULARY = -1
_SCAN_SCHEMA = """n_words long,
    matches array<struct<label string, base boolean, block long, containment double,
    places array<long>>>"""


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.9,
    stride: int = 24,
) -> DataFrame:
    """Add `n_words` and `matches`, the blocks with at least `threshold` of a template's word set.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased.
    Blocks are sliding windows of twice `stride` words that start every `stride` words, so a notice
    always fits in one block regardless of its position or line breaks. For longer templates, such
    as full license texts, the stride is doubled until the template fits.

    Each match has the template's `label` and `base`, the word offset of its `block`, the
    `containment`, and `places`, the offsets of exact matches starting in the block's first half.
    Null or empty text has no words and no matches. Rows are scanned independently.
    """
    words = _words(pa.array([template.text for template in templates], pa.string()))
    if (
        not 0 < threshold <= 1
        or stride < 1
        or not templates
        or not words.per_text().all()
    ):
        raise ValueError(
            "Expected a threshold in (0, 1], a stride, and templates that have words."
        )
    by_stride = defaultdict(list)
    for template, length in zip(templates, words.per_text().tolist(), strict=True):
        by_stride[stride << ((length - 1) // stride).bit_length()].append(template)
    vocabulary = _sort_vocabulary_by_frequency(documents, pc.unique(words.to_arrow()))
    indexes = [
        _TemplateIndex(group, vocabulary, threshold, step)
        for step, group in by_stride.items()
    ]
    scan_udf = per_text(partial(_match_templates, indexes, vocabulary), _SCAN_SCHEMA)
    row = pack_row_struct(documents, "n_words", "matches")
    return documents.select(row, scan_udf("text").alias("scan")).select(
        "row.*", "scan.*"
    )


def _sort_vocabulary_by_frequency(
    documents: DataFrame, vocabulary: pa.Array
) -> pa.Array:
    """Sort template words by ascending corpus frequency. Other words do not affect containment."""
    word_counts = (
        documents.select("text")
        .mapInArrow(
            partial(_count_vocabulary_words, vocabulary), "word long, count long"
        )
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(len(vocabulary), np.int64)
    counts[word_counts["word"].to_numpy()] = word_counts["count"].to_numpy()
    return vocabulary.take(np.argsort(counts, kind="stable"))


def _count_vocabulary_words(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary), np.int64)
    for batch in rebatch_by_bytes(batches, "text"):
        ranks = _lookup_word_ranks(_words(batch["text"]), vocabulary)
        counts += np.bincount(ranks[ranks != _OUT_OF_VOCABULARY], minlength=len(counts))
    yield pa.record_batch({"word": np.arange(len(counts)), "count": counts})


def _match_templates(
    indexes: Sequence["_TemplateIndex"], vocabulary: pa.Array, column: pa.Array
) -> pa.Array:
    words = _words(column)
    ranks = _lookup_word_ranks(words, vocabulary)
    matches = pa.concat_batches([index.matches(words, ranks) for index in indexes])
    matches = matches.sort_by([("owner", "ascending"), ("block", "ascending")])
    match_counts = np.bincount(matches["owner"].to_numpy(), minlength=len(column))
    match_lists = make_list_array(
        match_counts, matches.drop_columns("owner").to_struct_array()
    )
    return pa.StructArray.from_arrays(
        [words.per_text(), match_lists], ["n_words", "matches"]
    )


def _words(column: pa.Array) -> Words:
    texts = Texts.of(column).ascii_lower()
    return texts.words(texts.as_array(_IS_WORD_BYTE))


def _lookup_word_ranks(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return (
        pc.index_in(words.to_arrow(), vocabulary)
        .fill_null(_OUT_OF_VOCABULARY)
        .to_numpy()
    )


class _PackedRankSets:
    """Sets of word ranks packed into one sorted array, with the set id in the upper bits."""

    def __init__(self, set_ids: np.ndarray, ranks: np.ndarray):
        self._keys, _ = count_values(set_ids << 24 | ranks)
        self.number, self.rank = self._keys >> 24, self._keys & (2**24 - 1)
        _, self.sizes = count_values(self.number)
        set_idx, self.position = ragged_indices(self.sizes)
        self.size = self.sizes[set_idx]

    def hold(self, set_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        query_keys = set_ids << 24 | ranks
        return (
            self._keys.take(np.searchsorted(self._keys, query_keys), mode="clip")
            == query_keys
        )


class _TemplateIndex:
    """An index of templates sharing a stride. A block's id is its word offset within the slice."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        threshold: float,
        stride: int,
    ):
        words = _words(pa.array([template.text for template in templates], pa.string()))
        self._stride = stride
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._is_base = pa.array([template.base for template in templates], pa.bool_())
        self._wording = _lookup_word_ranks(words, vocabulary)
        self._wording_offsets = words.offsets
        self._sets = sets = _PackedRankSets(words.text_numbers(), self._wording)
        ratio = Fraction(threshold).limit_denominator(10**6)
        self._needed = np.array(
            [math.ceil(ratio * int(size)) for size in sets.sizes], np.int64
        )

        prefix = np.flatnonzero(sets.size - sets.position >= self._needed[sets.number])
        self._prefix_templates = sets.number[prefix[np.argsort(sets.rank[prefix])]]
        self._prefix_offsets = sizes_to_offsets(
            np.bincount(sets.rank[prefix], minlength=len(vocabulary))
        )

    def matches(self, words: Words, ranks: np.ndarray) -> pa.RecordBatch:
        """Return one row per matching (block, template) pair, with the text index as `owner`."""
        word_to_text = words.text_numbers()
        blocks = self._blocks(ranks, words.offsets[word_to_text])
        block, template = self._candidates(blocks)
        overlap = self._overlaps(blocks, block, template)
        is_match = overlap >= self._needed[template]
        block, template, text_idx = (
            block[is_match],
            template[is_match],
            word_to_text[block[is_match]],
        )
        matches = {
            "owner": text_idx,
            "label": self._labels.take(template),
            "base": self._is_base.take(template),
            "block": block - words.offsets[text_idx],
            "containment": overlap[is_match] / self._sets.sizes[template],
            "places": self._places(ranks, block, template, words.offsets, text_idx),
        }
        return pa.record_batch(matches)

    def _blocks(self, ranks: np.ndarray, text_start: np.ndarray) -> _PackedRankSets:
        """Assign each vocabulary word to its stride's block and to the previous block, if any."""
        word_idx = np.flatnonzero(ranks != _OUT_OF_VOCABULARY)
        block_start = word_idx - (word_idx - text_start[word_idx]) % self._stride
        has_previous = block_start > text_start[word_idx]
        block_ids = np.concatenate(
            [block_start, block_start[has_previous] - self._stride]
        )
        return _PackedRankSets(
            block_ids, ranks[np.concatenate([word_idx, word_idx[has_previous]])]
        )

    def _candidates(self, blocks: _PackedRankSets) -> tuple[np.ndarray, np.ndarray]:
        entry, pos = ragged_indices(np.diff(self._prefix_offsets)[blocks.rank])
        template = self._prefix_templates[
            self._prefix_offsets[blocks.rank[entry]] + pos
        ]
        length_mask = blocks.size[entry] >= self._needed[template]
        entry = entry[length_mask]
        template = template[length_mask]
        position_mask = (
            blocks.size[entry] - blocks.position[entry] >= self._needed[template]
        )
        pairs = _PackedRankSets(
            blocks.number[entry[position_mask]], template[position_mask]
        )
        return pairs.number, pairs.rank

    def _overlaps(
        self, blocks: _PackedRankSets, block: np.ndarray, template: np.ndarray
    ) -> np.ndarray:
        pair, pos = ragged_indices(self._sets.sizes[template])
        ranks = self._sets.rank[
            sizes_to_offsets(self._sets.sizes)[template[pair]] + pos
        ]
        return np.bincount(pair[blocks.hold(block[pair], ranks)], minlength=len(block))

    def _places(
        self,
        ranks: np.ndarray,
        block: np.ndarray,
        template: np.ndarray,
        text_offsets: np.ndarray,
        text_idx: np.ndarray,
    ) -> pa.ListArray:
        """Return offsets of exact template matches starting in each matched block's first half."""
        lengths = np.diff(self._wording_offsets)[template]
        num_starts = text_offsets[text_idx + 1] - block - lengths + 1
        match, offset = ragged_indices(np.clip(num_starts, 0, self._stride))
        start = block[match] + offset
        for i in range(lengths.max(initial=0)):
            pos = np.minimum(i, lengths[match] - 1)
            expected = self._wording[self._wording_offsets[template[match]] + pos]
            is_equal = ranks[start + pos] == expected
            match, start = match[is_equal], start[is_equal]
        match_offsets = start - text_offsets[text_idx[match]]
        return make_list_array(np.bincount(match, minlength=len(block)), match_offsets)
