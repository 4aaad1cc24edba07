"""Byte-pair encoding (BPE): merge a word's lowest-rank adjacent pair, leftmost first, until no merge applies."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from cartilha.llm.batches import lengths_to_offsets, concat_ranges

# Vectorised merging is quadratic in word length.
_MAX_MATRIX_WORD_LENGTH = 64


def _bytes_to_unicode() -> list[str]:
    """Map bytes to byte-level vocabulary characters: visible bytes to themselves, the rest to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    ]


class BpeMerges:
    """Ranked merge rules for a byte-level vocabulary that uses ``suffix`` as its end-of-word marker."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ) -> None:
        self._inner = np.array(
            [vocabulary[char] for char in _bytes_to_unicode()], np.int32
        )
        self._last = np.array(
            [vocabulary[char + suffix] for char in _bytes_to_unicode()], np.int32
        )
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def apply(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words at the given byte ranges of ``data``, returning token ids and per-word counts."""
        offsets = lengths_to_offsets(lengths)
        word_bytes = data[concat_ranges(starts, lengths)]
        ids = self._inner[word_bytes]
        counts = lengths.copy()
        ids[offsets[1:] - 1] = self._last[word_bytes[offsets[1:] - 1]]
        for word_indices, merged in self._merge_short(ids, offsets):
            counts[word_indices] = merged.shape[1]
            ids[offsets[word_indices, None] + np.arange(merged.shape[1])] = merged
        for word_index in np.flatnonzero(lengths > _MAX_MATRIX_WORD_LENGTH):
            merged = self._merge_long(
                ids[offsets[word_index] : offsets[word_index + 1]].tolist()
            )
            counts[word_index] = len(merged)
            ids[offsets[word_index] : offsets[word_index] + len(merged)] = merged
        return ids[concat_ranges(offsets[:-1], counts)], counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks. Pairs with no merge rule get -1, which sorts last after the unsigned cast."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_short(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge equal-length words as a matrix. After one merge each, they join the batch that is one token shorter."""
        lengths = np.diff(offsets)
        max_width = lengths[lengths <= _MAX_MATRIX_WORD_LENGTH].max(initial=1)
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_rows = ids[offsets[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            rows = np.concatenate([rows, new_rows])
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = best_ranks < len(self._merged)
            yield word_indices[~can_merge], rows[~can_merge]
            keep_mask = (np.arange(width) != merge_pos[:, None]) & can_merge[:, None]
            word_indices = word_indices[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = rows[keep_mask].reshape(len(word_indices), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(word_indices), width - 2)
            rows[np.arange(len(word_indices)), merge_pos] = self._merged[
                best_ranks[can_merge]
            ]
            for pair_pos in (merge_pos - 1, merge_pos):
                valid = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                ranks[valid, pair_pos[valid]] = self._ranks(
                    rows[valid, pair_pos[valid]], rows[valid, pair_pos[valid] + 1]
                )
        yield word_indices, rows

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge a long word using a heap of pairs over a linked list, where -1 marks both ends and removed tokens."""
        ids = [-1, *ids, -1]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap: list[tuple[int, int]] = []

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(ids[pos] << 32 | ids[next_pos[pos]])

        def push_pairs(*positions: int) -> None:
            for pos in positions:
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_pairs(*range(len(ids) - 1))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pairs(prev_pos[pos], pos)
        return [token for token in ids if token >= 0]
