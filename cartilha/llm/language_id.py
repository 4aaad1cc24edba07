"""Word-level language identification with a linear-chain conditional random field, supporting code-switched text.

A word is a lowercased run of letters and marks. Its features are its prefixes, suffixes, character
n-grams, and frequency in each language's lexicon. Learned transitions propagate the language across
ambiguous words. Each document is a single chain, regardless of length.

Predictions depend only on ``text``. Every row gets one, including duplicates, regardless of ``doc_id``.
Text that is null or has no letters is labelled ``und`` with a score of 0, as is all text if the model has
no languages. Text in an unknown script also scores 0. Ties between languages are broken alphabetically.
Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substr

from cartilha.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    count_values,
)
from cartilha.llm.corpus import (
    build_lookup,
    sample_per_class,
    load_metadata,
    text_or_empty,
)
from cartilha.llm.crf import Crf, SparseFeatures, CrfTrainer, forward_backward
from cartilha.llm.words import (
    CharacterMap,
    Words,
    code_points,
    decode_code_points,
    split_words,
)
from cartilha.sources.storage import materialize, write_json

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_WORD_CHAR_PATTERN = regex.compile(r"[\p{L}\p{M}]")
_LOWER_LETTERS = CharacterMap(
    lambda character: (
        character.lower()[0] if _WORD_CHAR_PATTERN.match(character) else " "
    )
)

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFIX, _SUFFIX, _LISTED = np.uint32([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F])

_CHAIN_WORDS = 40
_WORDS_PER_STEP = 100 * _CHAIN_WORDS
_WORDS_BETWEEN_SWITCHES = 20
_MIN_STEPS = 30


def _tokenize(texts: pa.Array) -> Words:
    points, offsets = code_points(texts)
    return split_words(
        pa.array(decode_code_points(_LOWER_LETTERS(points), offsets), pa.string())
    )


def _character_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and feature hashes for character n-grams, prefixes and suffixes."""
    points, offsets = code_points(vocabulary)
    lengths = np.diff(offsets)
    word_indices = lengths_to_parent_indices(lengths)
    remaining_chars = offsets[1:][word_indices] - np.arange(len(points))
    hashes = np.zeros(len(points), np.uint32)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        hashes = (
            (hashes ^ hashes >> 15) + np.roll(points, 1 - size)
        ) * _HASH_MULTIPLIER
        if size <= _MAX_NGRAM_LENGTH:
            yield word_indices[remaining_chars >= size], hashes[remaining_chars >= size]
        eligible_words = np.flatnonzero(lengths >= size)
        yield eligible_words, hashes[offsets[eligible_words]] * _PREFIX
        yield eligible_words, hashes[offsets[eligible_words + 1] - size] * _SUFFIX


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language identification model and its lexicon.

    ``rarity`` has one row per ``lexicon`` word and one column per language; 0 means the word is not in
    that language's lexicon. ``letters`` holds the code points seen during training.
    """

    languages: list[str]
    lexicon: pa.Array
    rarity: np.ndarray
    letters: np.ndarray
    crf: Crf

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        metadata = load_metadata(spark, path)
        languages = metadata["languages"]
        lexicon = pa.array(metadata["lexicon"], pa.string())
        rarity = np.array(metadata["rarity"], np.uint8).reshape(
            len(lexicon), len(languages)
        )
        weights = np.array(metadata["weights"], np.float32).reshape(
            len(languages), 1 << _FEATURE_BITS
        )
        crf = Crf(
            weights,
            np.array(metadata["transitions"]).reshape(len(languages), len(languages)),
        )
        return cls(
            languages, lexicon, rarity, np.array(metadata["letters"], np.uint32), crf
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file, for inference on unlabelled crawls."""
        arrays = {
            "lexicon": self.lexicon,
            "rarity": self.rarity,
            "letters": self.letters,
            **vars(self.crf),
        }
        write_json(
            spark,
            path,
            {"languages": self.languages}
            | {name: array.tolist() for name, array in arrays.items()},
        )

    def features(self, vocabulary: pa.Array) -> SparseFeatures:
        lexicon_indices = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        known_words = np.flatnonzero(lexicon_indices >= 0)
        rows, languages = np.nonzero(self.rarity[lexicon_indices[known_words]])
        rarity_keys = (
            languages << 8 | self.rarity[lexicon_indices[known_words[rows]], languages]
        ).astype(np.uint32)
        word_indices, hashes = zip(
            (known_words[rows], rarity_keys * _LISTED),
            *_character_features(vocabulary),
            strict=True,
        )
        return SparseFeatures(
            len(vocabulary),
            np.concatenate(word_indices),
            np.concatenate(hashes) >> 32 - _FEATURE_BITS,
        )

    def probabilities(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability for each language, given its whole text.

        Words with no known letters get zero probability for every language.
        """
        if not self.languages:
            return np.zeros((len(words.codes), 1))
        points, offsets = code_points(words.vocabulary)
        has_known_letter = (
            np.diff(lengths_to_offsets(np.isin(points, self.letters))[offsets]) > 0
        )
        scores = self.crf.scores(self.features(words.vocabulary))[words.codes]
        probabilities, _ = forward_backward(scores, words.counts, self.crf.transitions)
        probabilities[~has_known_letter[words.codes]] = 0
        return probabilities

    def names(self, labels: np.ndarray) -> pa.Array:
        return pa.array(self.languages or [UNDETERMINED]).take(labels)


def _count_words(batch: pa.RecordBatch) -> Columns:
    words = _tokenize(batch["text"])
    languages = batch["lang"].dictionary_encode()
    labels = np.repeat(languages.indices.to_numpy().astype(np.int64), words.counts)
    pairs, counts = count_values(labels << 32 | words.codes)
    lang = languages.dictionary.take(pairs >> 32)
    word = words.vocabulary.take(pairs & 0xFFFFFFFF)
    return {"lang": lang, "word": word, "n": counts}


def _build_lexicons(labelled: DataFrame, lexicon_size: int) -> pa.Table:
    """Build per-language lexicons from all labelled text.

    Words need a relative frequency of at least ``1 / lexicon_size``, which caps each lexicon at that size.
    """
    batch_counts = map_batches(
        labelled.select("lang", "text"),
        _count_words,
        "lang string, word string, n long",
    )
    counts = materialize(
        batch_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter("n > 2")
    )
    with_totals = build_lookup(
        counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang"
    ).join(counts)
    frequent_words = with_totals.filter(col("n") >= col("total") / lexicon_size)
    return frequent_words.selectExpr(
        "lang", "word", "1 + int(log(4, total / n)) AS rarity"
    ).toArrow()


def _interleave_passages(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Return word indices shuffled in contiguous spans, mixing passages to simulate code-switching."""
    starts = np.union1d(
        0, np.flatnonzero(rng.random(n_words) < 1 / _WORDS_BETWEEN_SWITCHES)
    )
    order = rng.permutation(len(starts))
    return concat_ranges(starts[order], np.diff(starts, append=n_words)[order])


def _fit(model: LanguageModel, words: Words, labels: np.ndarray, epochs: int) -> None:
    trainer = CrfTrainer(model.crf)
    rng = np.random.default_rng(0)
    steps_per_epoch = len(labels) // _WORDS_PER_STEP + 1
    for _ in range(max(epochs, _MIN_STEPS // steps_per_epoch)):
        for batch_indices in np.array_split(
            _interleave_passages(len(labels), rng), steps_per_epoch
        ):
            unique_codes, codes = np.unique(
                words.codes[batch_indices], return_inverse=True
            )
            lengths = np.bincount(np.arange(len(batch_indices)) // _CHAIN_WORDS)
            trainer.step(
                model.features(words.vocabulary.take(unique_codes)),
                codes,
                lengths,
                labels[batch_indices],
            )


def train_language_model(
    docs: DataFrame,
    passages_per_language: int = 200,
    passage_length: int = 1_000,
    lexicon_size: int = 20_000,
    epochs: int = 2,
) -> LanguageModel:
    """Train a model on the ``docs`` that have a non-null ``lang`` and contain at least one letter.

    Lexicons are built from all of them. The weights are fitted on a bounded sample: per language, at most
    ``passages_per_language`` passages of ``passage_length`` characters, taken at pseudorandom offsets.
    Each document has a single language, so passages are interleaved into code-switched chains.
    """
    labelled = docs.select("doc_id", col("lang").cast("string"), text_or_empty())
    labelled = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    start = (
        pmod(F.hash("doc_id"), greatest(length("text") - passage_length, lit(1))) + 1
    )
    passages = labelled.withColumn("text", substr("text", start, lit(passage_length)))
    sample = sample_per_class(
        passages, "lang", "doc_id", passages_per_language
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    lexicon_entries = _build_lexicons(labelled, lexicon_size)

    languages = sample["lang"].unique()
    lexicon = lexicon_entries["word"].unique()
    rarity = np.zeros((len(lexicon), len(languages)), np.uint8)
    indices = (
        pc.index_in(lexicon_entries["word"], lexicon).to_numpy(),
        pc.index_in(lexicon_entries["lang"], languages).to_numpy(),
    )
    rarity[indices] = lexicon_entries["rarity"].to_numpy()
    words = _tokenize(sample["text"].combine_chunks())
    letters = np.union1d(code_points(words.vocabulary)[0], code_points(lexicon)[0])
    crf = Crf.untrained(len(languages), 1 << _FEATURE_BITS)
    model = LanguageModel(languages.to_pylist(), lexicon, rarity, letters, crf)
    if len(words.codes):
        _fit(
            model,
            words,
            np.repeat(pc.index_in(sample["lang"], languages).to_numpy(), words.counts),
            epochs,
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's ``lang_pred``, ``score`` (expected fraction of words in that language) and ``n_switches``."""

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        probabilities = model.probabilities(words)
        doc_indices = lengths_to_parent_indices(words.counts)
        expected_counts = np.stack(
            [
                np.bincount(doc_indices, column, len(batch))
                for column in probabilities.T
            ],
            axis=1,
        )
        switch_doc_indices = doc_indices[1:][
            (np.diff(probabilities.argmax(axis=1)) != 0) & (np.diff(doc_indices) == 0)
        ]
        has_letter = pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
        return {
            "lang_pred": pc.if_else(
                has_letter, model.names(expected_counts.argmax(axis=1)), UNDETERMINED
            ),
            "score": pc.if_else(
                has_letter,
                np.round(expected_counts.max(axis=1) / np.maximum(words.counts, 1), 9),
                0.0,
            ),
            "n_switches": np.bincount(switch_doc_indices, minlength=len(batch)),
        }

    schema = "lang_pred string, score double, n_switches long"
    return map_batches(
        docs.select("doc_id", text_or_empty()), predict_batch, schema, "doc_id"
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``words``, their most likely ``languages``, and the corresponding ``probabilities``."""

    def label_batch(batch: pa.RecordBatch) -> Columns:
        words = _tokenize(batch["text"])
        probabilities = model.probabilities(words)
        return {
            "words": to_list_array(words.vocabulary.take(words.codes), words.offsets),
            "languages": to_list_array(
                model.names(probabilities.argmax(axis=1)), words.offsets
            ),
            "probabilities": to_list_array(probabilities.max(axis=1), words.offsets),
        }

    schema = "words array<string>, languages array<string>, probabilities array<double>"
    return map_batches(
        docs.select("doc_id", text_or_empty()), label_batch, schema, "doc_id"
    )
