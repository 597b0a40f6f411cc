"""Encode texts as token ids using a word-level cache, calling the tokenizer only on cache misses.

A tokenizer that pre-tokenizes text into words never merges across word boundaries, so a text's ids are the
concatenation of its words' ids. Words repeat often, so caching is about ten times faster than encoding whole texts.
Tokenizers that are not known to work this way fall back to whole-text encoding.
"""

import json
import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ratingflow.llm.kernels.batches import flatten_binary_column
from ratingflow.llm.kernels.words import Words

_SLOT_BITS = 22

# Tokenizer pipeline steps known not to cross the boundaries found by ``_find_word_starts``.
_LOWER_CASE = {"type": "Lowercase"}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    _LOWER_CASE,
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT_KEEPING_SPACES = [_BYTE_LEVEL | {"use_regex": True}]
_SPLIT_DROPPING_SPACES = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]

# The steps above never split a word matching this pattern, so it can be passed directly to the tokenizer's model.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+")

# Byte-level vocabularies map non-printable and whitespace Latin-1 bytes to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_BYTE_ALPHABET = "".join(
    chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _build_byte_mask(string.ascii_letters.encode())
_VISIBLE = _build_byte_mask(bytes(range(0x21, 0x7F)))
# In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
_NON_SPACE_LEAD_BYTE = ~_build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")


class Encoder:
    """Encode texts with the tokenizer in the JSON ``definition``, without adding special tokens or truncating.

    Words are cached by 64-bit hash in a direct-mapped table of ``2 ** slot_bits`` slots. A slot collision evicts the
    previous entry.
    """

    def __init__(self, definition: str, slot_bits: int = _SLOT_BITS) -> None:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

        config = json.loads(definition)
        self.wordwise = _supports_word_caching(config)
        self._lowers_case = _LOWER_CASE in _steps(config["normalizer"])
        self._keeps_spaces = _steps(config["pre_tokenizer"]) == _SPLIT_KEEPING_SPACES

        # Each cache slot stores a word's hash and the offset and count of its token ids in ``_ids``.
        self._slot_bits = slot_bits
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids, self._used = np.zeros(0, "<u4"), 0

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets for a non-empty binary column, appending ``end_id`` to each text."""
        if self.wordwise:
            data, offsets = flatten_binary_column(texts)
            starts = _find_word_starts(data, offsets)
            words = Words(
                np.pad(data, (0, 8)),
                starts[:-1],
                np.diff(starts),
                np.searchsorted(starts, offsets),
            )
            ids, offsets = self._look_up(words)
            offsets = offsets[words.offsets]
        else:
            ids, offsets = _flatten(
                [
                    self._encode(text.decode(errors="replace"))
                    for text in texts.to_pylist()
                ]
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets, encoding any cache misses."""
        if self._used > 2 * len(self._slots):
            self._slots[:], self._used = 0, 0
        hashes = words.hashes()
        slots = (hashes >> 64 - self._slot_bits).view(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        data = words.data.tobytes()
        spans = zip(
            words.starts[unique_misses].tolist(), words.lengths[unique_misses].tolist()
        )
        offsets = self._remember(
            [
                data[start : start + length].decode(errors="replace")
                for start, length in spans
            ]
        )
        entries["hash"][unique_misses] = hashes[unique_misses]
        entries["start"][misses], entries["count"][misses] = (
            offsets[inverse],
            np.diff(offsets)[inverse],
        )
        self._slots[slots[unique_misses]] = entries[unique_misses]

        offsets = np.append(0, np.cumsum(entries["count"]))
        indices = np.repeat(entries["start"] - offsets[:-1], entries["count"])
        indices += np.arange(len(indices))
        return self._ids.take(indices), offsets

    def _remember(self, words: list[str]) -> np.ndarray:
        """Encode uncached words, append their token ids to ``_ids`` and return their offsets."""
        tokenize = self._tokenizer.model.tokenize
        id_lists = []
        for word in words:
            if _PLAIN_WORD.fullmatch(word):
                word = word.lower() if self._lowers_case else word
                word = word if self._keeps_spaces else word.lstrip()
                id_lists.append(
                    [
                        token.id
                        for token in tokenize(
                            str(word.encode(), "latin-1").translate(_BYTE_ALPHABET)
                        )
                    ]
                )
            else:
                id_lists.append(self._encode(word))
        ids, offsets = _flatten(id_lists)
        offsets += self._used
        if offsets[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, offsets[-1]))
        self._ids[self._used : offsets[-1]], self._used = ids, int(offsets[-1])
        return offsets

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), np.cumsum(
        [0, *map(len, id_lists)]
    )


def _steps(component: dict | None) -> list[dict]:
    return (
        component.get("normalizers", component.get("pretokenizers", [component]))
        if component
        else []
    )


def _supports_word_caching(config: dict) -> bool:
    return (
        _steps(config["pre_tokenizer"])
        in (_SPLIT_KEEPING_SPACES, _SPLIT_DROPPING_SPACES)
        and all(step in _NORMALIZERS for step in _steps(config["normalizer"]))
        and all(
            re.fullmatch(r"<[|/\w]+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def _find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus positions within each text where the tokenizer is guaranteed to split."""
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    left, right = data[:-1], data[1:]
    spaces = np.flatnonzero(left == ord(" "))
    is_boundary[spaces] = _NON_SPACE_LEAD_BYTE.take(right.take(spaces))
    line_ends = np.flatnonzero(left == ord("\n"))
    is_boundary[line_ends + 1] |= (
        _LETTER[right[line_ends]] & _VISIBLE[data[line_ends - 1]]
    )
    is_boundary[line_ends] = _VISIBLE[data[line_ends - 1]]
    before_punctuation = np.flatnonzero((right >= ord("!")) & (right <= ord(".")))
    is_boundary[before_punctuation + 1] = _LETTER[left[before_punctuation]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
