"""Token ids from a `tokenizers` file, encoding each different word of a task only once.

A byte-level tokenizer never merges across certain borders, such as the one before a word's leading
space. Texts are cut there into chunks, only unseen chunks go to the tokenizer, and the ids are
gathered. They equal those of the whole text. Tokenizers of other kinds are given whole texts.
"""

import codecs
import json
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillwatch.llm.texts import Texts, make_byte_table

_REMEMBERED_BYTES = 2**23

# First bytes of the UTF-8 forms of white space beyond ASCII.
_UNICODE_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_IS_WHITESPACE = make_byte_table(bytes.isspace)
_IS_VISIBLE = make_byte_table(
    lambda byte: byte > b" " and byte not in _UNICODE_WHITESPACE_LEAD_BYTES
)
_IS_LETTER = make_byte_table(bytes.isalpha)
_IS_OTHER_ASCII = make_byte_table(lambda byte: byte.isascii() and not byte.isalpha())

# An optional space and Latin, Greek or Cyrillic letters: one word to a byte-level tokenizer.
_SIMPLE_WORD_PATTERN = r"\A ?[^\PL\x{0530}-\x{10FFFF}]+\z"


def _byte_level_alphabet() -> str:
    """How a byte-level vocabulary spells each byte: as itself if it prints, else from U+0100 on."""
    stand_ins = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(stand_ins) for c in characters
    )


class TextEncoder:
    """Made where the file lies; it carries the file's content to the tasks.

    The string of a special token, where a text contains it, is ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._cuts_words = _uses_byte_level_pretokenizer(json.loads(self._definition))
        self.vocabulary_size = (
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1
        )
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")
        self._forget()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of each text's. Null has none."""
        if self._chunks.nbytes > _REMEMBERED_BYTES:
            self._forget()
        texts = Texts.of(column)
        edges = self._chunk_edges(texts)
        known = len(self._chunks)
        numbered = pa.concat_arrays([self._chunks, Texts(texts.data, edges).to_arrow()])
        numbered = numbered.dictionary_encode()
        self._chunks = numbered.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(self._chunks[known:])]
        )

        ids = Texts.of(self._ids.take(numbered.indices[known:]))
        offsets = (
            ids.offsets[np.searchsorted(edges, texts.offsets)] // self.id_type.itemsize
        )
        return np.frombuffer(ids.data, self.id_type), offsets

    def _forget(self) -> None:
        self._chunks = self._ids = pa.array([], pa.binary())

    def _chunk_edges(self, texts: Texts) -> np.ndarray:
        is_edge = np.zeros(len(texts.data) + 1, bool)
        is_edge[texts.offsets] = True
        if self._cuts_words:
            white, visible, letter, other_ascii = (
                texts.as_array(table).view(bool)
                for table in (_IS_WHITESPACE, _IS_VISIBLE, _IS_LETTER, _IS_OTHER_ASCII)
            )
            in_one_text = ~is_edge[1:-1]
            last_white = white[:-1] & visible[1:] & in_one_text
            stands_alone = last_white & (texts.as_array()[:-1] != ord(" "))
            is_edge[1:-1] |= stands_alone | (letter[:-1] & other_ascii[1:])
            is_edge[:-2] |= last_white
        return np.flatnonzero(is_edge)

    def _encode_each(self, chunks: pa.Array) -> pa.Array:
        """Plain words go straight to the tokenizer's model, which takes a third of the time."""
        texts = Texts.of(chunks)
        tokenizer = self._tokenizer
        is_word = pc.match_substring_regex(
            chunks.cast(pa.string()), _SIMPLE_WORD_PATTERN
        )
        is_plain = is_word.to_numpy(zero_copy_only=False) & self._cuts_words
        spelled, _ = codecs.charmap_decode(texts.data, "strict", _byte_level_alphabet())
        merge = tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for (start, end), plain in zip(
            pairwise(texts.offsets.tolist()), is_plain, strict=True
        ):
            if plain:
                ids += [token.id for token in merge(spelled[start:end])]
            else:
                chunk = texts.data[start:end].decode()
                ids += tokenizer.encode(chunk, add_special_tokens=False).ids
            offsets.append(len(ids))
        data = np.array(ids, self.id_type).tobytes()
        return Texts(data, np.array(offsets) * self.id_type.itemsize).to_arrow()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    return (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space", True)
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
