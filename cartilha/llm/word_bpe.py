"""Byte-level BPE tokenizer with an end-of-word suffix, loaded from a ``tokenizers`` file and run on Arrow batches."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from cartilha.llm.batches import to_list_array, list_lengths, lengths_to_offsets
from cartilha.llm.merges import BpeMerges
from cartilha.llm.transducer import Transducer
from cartilha.llm.words import Words, split_words

_SUPPORTED_STEPS = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")

# Text up to U+024F (below the combining marks) is already NFC, and all Unicode versions agree on its case and class.
_NEEDS_FULL_NORMALISATION = r"[^\x00-\x{24F}]"
_CHUNK_DELIMITER = "\n"


def _expand_codes(
    words: Words, values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each vocabulary code with its slice of ``values``. Return the flat values and per-text offsets."""
    expanded = to_list_array(values, offsets).take(words.codes)
    return expanded.values.to_numpy(), expanded.offsets.to_numpy()[words.offsets]


class WordBpe:
    """BPE tokenizer whose IDs match the ``tokenizers`` library without added special tokens, truncation or padding."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        steps = [
            *(config["normalizer"] or {}).get("normalizers", ()),
            *(config["pre_tokenizer"] or {}).get("pretokenizers", ()),
        ]
        unsupported = config["decoder"] or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        )
        if (
            unsupported
            or [step["type"] for step in steps] != _SUPPORTED_STEPS
            or not model.get("end_of_word_suffix")
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        pattern = steps[_SUPPORTED_STEPS.index("Split")]["pattern"]["Regex"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._merges = BpeMerges(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._special).items()
        }
        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._words_and_ends = regex.compile(f"{pattern}|{_CHUNK_DELIMITER}")
        self._around_special = regex.compile(
            "(" + "|".join(map(regex.escape, [*self._special, _CHUNK_DELIMITER])) + ")"
        )
        self._normaliser = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

    def words(self, texts: pa.Array) -> Words:
        """Normalise and pre-tokenise texts. Words never span whitespace, so each distinct chunk is processed once."""
        chunks = split_words(texts)
        needs_slow_path = pc.match_substring_regex(
            chunks.vocabulary, _NEEDS_FULL_NORMALISATION
        )
        for special_token in self._special:
            needs_slow_path = pc.or_(
                needs_slow_path, pc.match_substring(chunks.vocabulary, special_token)
            )
        fast_path_chunks = chunks.vocabulary.filter(
            pc.invert(needs_slow_path)
        ).to_numpy(zero_copy_only=False)
        pieces = self._words_and_ends.findall(
            _CHUNK_DELIMITER.join([*fast_path_chunks, ""]).lower()
        )
        for chunk in chunks.vocabulary.filter(needs_slow_path).to_pylist():
            pieces += [*self._words_of(chunk), _CHUNK_DELIMITER]
        delimited_words = pa.array(pieces, pa.string())
        is_word = pc.not_equal(delimited_words, _CHUNK_DELIMITER)
        chunk_ends = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        encoded = delimited_words.filter(is_word).dictionary_encode()
        code_map = np.argsort(
            np.argsort(needs_slow_path.to_numpy(zero_copy_only=False), kind="stable"),
            kind="stable",
        )
        reordered = chunks._replace(codes=code_map[chunks.codes])
        offsets = lengths_to_offsets(np.diff(chunk_ends, prepend=-1) - 1)
        return Words(
            encoded.dictionary,
            *_expand_codes(reordered, encoded.indices.to_numpy(), offsets),
        )

    def ids_of_words(
        self, words: pa.Array, lexicon: Transducer | None = None
    ) -> pa.ListArray:
        """Return token IDs for distinct words, using the lexicon where possible and falling back to BPE merges."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(
            pc.binary_join(to_list_array(words, np.array([0, len(words)])), "")[
                0
            ].as_buffer(),
            np.uint8,
        )
        empty_lookup = np.empty(0, np.int32), np.zeros(len(words), np.int64)
        lexicon_ids, lexicon_counts = (
            lexicon.look_up(data, offsets) if lexicon else empty_lookup
        )
        miss_indices = np.flatnonzero(lexicon_counts == 0)
        merged_ids, merged_counts = self._merges.apply(
            data, offsets[miss_indices], lengths[miss_indices]
        )
        id_lists = to_list_array(
            np.concatenate(
                [lexicon_ids, merged_ids, np.array([*self._special.values()], np.int32)]
            ),
            lengths_to_offsets(
                np.concatenate(
                    [
                        lexicon_counts,
                        merged_counts,
                        np.ones(len(self._special), np.int64),
                    ]
                )
            ),
        )
        list_indices = np.arange(len(words))
        list_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        special_indices = pc.index_in(words, pa.array([*self._special], pa.string()))
        return id_lists.take(
            pc.coalesce(
                pc.add(special_indices, len(words) + len(miss_indices)), list_indices
            )
        )

    def encode(
        self, texts: pa.Array, lexicon: Transducer | None = None
    ) -> pa.ListArray:
        words = self.words(texts)
        ids = self.ids_of_words(words.vocabulary, lexicon)
        return to_list_array(
            *_expand_codes(words, ids.values.to_numpy(), ids.offsets.to_numpy())
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Join token strings with spaces, since the tokenizer file defines no decoder. Unknown IDs are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(list_lengths(ids))
        unknown_indices = np.flatnonzero(
            (flat_ids < 0) | (flat_ids >= len(self._spellings))
        )
        tokens = self._spellings.take(np.delete(flat_ids, unknown_indices))
        return pc.binary_join(
            to_list_array(tokens, offsets - np.searchsorted(unknown_indices, offsets)),
            " ",
        )

    def _words_of(self, chunk: str) -> Iterator[str]:
        """Split a chunk into words using the ``tokenizers`` library's Unicode tables.

        Special tokens are matched before normalisation and yielded as single words.
        """
        for part in self._around_special.split(chunk):
            if part in self._special:
                yield part
            else:
                yield from (
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normaliser.normalize_str(part)
                    )
                )
