"""A minimal acyclic finite-state transducer (FST) from words to token IDs, stored as a flat, memory-mappable file.

IDs are emitted on the earliest arc where all reachable words share them, and equivalent states are
merged, so words share both prefixes and suffixes (Mihov and Maurel, 2000).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np

from cartilha.llm.batches import lengths_to_offsets, concat_ranges

Ids = tuple[int, ...]

_INTEGER = np.dtype("<i4")
_NUM_SECTIONS = 6
_MAX_STATES = 1 << 23


def compile_transducer(entries: Mapping[bytes, Ids]) -> bytes:
    """Compile a lexicon to a serialized FST: a header of six array lengths, followed by the six int32 arrays."""
    outputs: dict[Ids, int] = {(): 0}
    state_registry: dict[tuple, int] = {}

    def build_state(
        sorted_entries: Sequence[tuple[bytes, Ids]], depth: int, n_emitted: int
    ) -> int:
        """Get or create the state for ``sorted_entries`` after consuming ``depth`` bytes and emitting ``n_emitted`` IDs."""
        final_output, arcs = -1, []
        for label, group in groupby(
            sorted_entries, lambda entry: entry[0][depth : depth + 1]
        ):
            group_entries = list(group)
            common_ids = commonprefix([ids for _, ids in group_entries])
            output = outputs.setdefault(common_ids[n_emitted:], len(outputs))
            if label:
                arcs.append(
                    (
                        label[0],
                        build_state(group_entries, depth + 1, len(common_ids)),
                        output,
                    )
                )
            else:
                final_output = output
        return state_registry.setdefault(
            (final_output, tuple(arcs)), len(state_registry)
        )

    build_state(sorted(entries.items()), 0, 0)
    if len(state_registry) > _MAX_STATES:
        raise ValueError("The lexicon is too large for 32-bit arc keys")
    arcs = [
        (state << 8 | byte, *rest)
        for state, (_, out_arcs) in enumerate(state_registry)
        for byte, *rest in out_arcs
    ]
    sections = [
        *np.array(arcs, np.int64).reshape(-1, 3).T,
        [final_output for final_output, _ in state_registry],
        lengths_to_offsets(np.array([len(ids) for ids in outputs])),
        [token for ids in outputs for token in ids],
    ]
    return b"".join(
        np.asarray(part, _INTEGER).tobytes()
        for part in ([len(part) for part in sections], *sections)
    )


class Transducer:
    """A memory-mapped compiled lexicon. All workers on a machine share the mapped pages."""

    def __init__(self, path: str) -> None:
        mapped = np.asarray(np.memmap(path, _INTEGER, mode="r"))
        sections = np.split(
            mapped[_NUM_SECTIONS:], np.cumsum(mapped[: _NUM_SECTIONS - 1])
        )
        (
            self._arc_keys,
            self._targets,
            self._arc_outputs,
            self._final_outputs,
            self._offsets,
            self._ids,
        ) = sections

    @property
    def n_states(self) -> int:
        return len(self._final_outputs)

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up a batch of words given as bytes and offsets. Return token IDs and per-word token counts (0 if not found)."""
        lengths = np.diff(offsets)
        # Allocate one output slot per byte of each word, plus one for its final state.
        slot_offsets = lengths_to_offsets(lengths + 1)
        slot_outputs = np.zeros(slot_offsets[-1], np.int32)
        is_known = np.zeros(len(lengths), bool)
        active_words = np.arange(len(lengths) if len(self._arc_keys) else 0)
        states = np.full(len(active_words), self.n_states - 1, np.int32)
        depth = 0
        while len(active_words):
            at_end = lengths[active_words] == depth
            final_outputs = self._final_outputs[states[at_end]]
            (
                is_known[active_words[at_end]],
                slot_outputs[slot_offsets[active_words[at_end]] + depth],
            ) = (final_outputs >= 0, final_outputs)
            active_words = active_words[~at_end]
            keys = states[~at_end] << 8 | data[offsets[active_words] + depth]
            arcs = np.minimum(
                np.searchsorted(self._arc_keys, keys), len(self._arc_keys) - 1
            )
            has_arc = self._arc_keys[arcs] == keys
            active_words = active_words[has_arc]
            arcs = arcs[has_arc]
            slot_outputs[slot_offsets[active_words] + depth] = self._arc_outputs[arcs]
            states, depth = self._targets[arcs], depth + 1
        emitting_slots = np.flatnonzero(
            (slot_outputs > 0) & np.repeat(is_known, lengths + 1)
        )
        starts = self._offsets[slot_outputs[emitting_slots]]
        ends = self._offsets[slot_outputs[emitting_slots] + 1]
        counts = np.diff(
            lengths_to_offsets(ends - starts)[
                np.searchsorted(emitting_slots, slot_offsets)
            ]
        )
        return self._ids[concat_ranges(starts, ends - starts)], counts
