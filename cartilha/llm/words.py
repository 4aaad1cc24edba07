"""Vectorised conversion of text batches to arrays of code points and words."""

from __future__ import annotations

import sys
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.batches import list_lengths, lengths_to_offsets

SPACE = ord(" ")

_UNSEEN = 0xFFFFFFFF


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode them, so expensive steps can run once per distinct word."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(list_lengths(word_lists))
    # Leading or trailing whitespace yields an empty word, which remains in the vocabulary but is never referenced.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the per-text offsets."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def decode_code_points(codepoints: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Convert code points and offsets back to strings. Inverse of ``code_points``."""
    joined = codepoints.astype("<u4", copy=False).tobytes().decode("utf-32-le")
    return [joined[start:end] for start, end in pairwise(offsets.tolist())]


class CharacterMap:
    """Apply a character-to-character ``rule`` to code point arrays, caching the result for each distinct character."""

    def __init__(self, rule: Callable[[str], str]) -> None:
        self._rule = rule
        self._table: np.ndarray | None = None

    def __call__(self, codepoints: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)
        mapped = self._table[codepoints]
        if mapped.max(initial=0) < _UNSEEN:
            return mapped
        for codepoint in np.unique(codepoints[mapped == _UNSEEN]).tolist():
            self._table[codepoint] = ord(self._rule(chr(codepoint)))
        return self._table[codepoints]
