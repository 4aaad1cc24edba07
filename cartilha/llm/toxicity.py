"""Toxicity scoring with a weighted lexicon, matched against folded text by an Aho-Corasick automaton.

A document's density is its total match weight per 100 words. Matches inside an exception phrase are
ignored, and when several terms match at the same word, only the highest-weighted one counts. The score is
a logistic function of ``log1p(density)``.

Scoring uses only ``text``, without truncation. Every row is scored, regardless of its ``doc_id`` or any
duplicates. Null or empty text has no matches and gets the minimum score. Other columns are ignored, and
empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, exp, log, log1p

from cartilha.llm import folding
from cartilha.llm.batches import (
    Columns,
    list_lengths,
    map_batches,
    lengths_to_parent_indices,
    count_values,
)
from cartilha.llm.corpus import (
    build_lookup,
    sample_per_class,
    load_metadata,
    text_or_empty,
)
from cartilha.llm.words import SPACE, decode_code_points, split_words
from cartilha.sources.storage import materialize_with_metrics, write_json

STEM_WILDCARD = "*"

# Common English insults and their weights, used as the default until a lexicon is trained on labels.
SEED_TERMS = {
    "idiot*": 1.0,
    "moron*": 1.0,
    "imbecil*": 1.0,
    "cretin*": 1.0,
    "dumbass*": 1.0,
    "scumbag*": 1.0,
    "bastard*": 1.0,
    "stupid": 0.7,
    "loser*": 0.7,
    "shut up": 0.5,
    "kill yourself": 2.0,
    "piece of trash": 1.0,
}

# Allowlist of harmless phrases that contain a potentially toxic word.
EXCEPTION_PHRASES = (
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "no stupid questions",
    "losers bracket",
    "bastard sword",
    "trash can",
    "trash bin",
    "trash bag",
    "take out the trash",
    "pond scum",
    "soap scum",
    "circus clown",
)

# Added to every word count so that a single match in a very short text does not produce an extreme density.
_LENGTH_PADDING = 20
_STEM_LENGTHS = (4, 5, 6)
# Maximum number of occurrences of a term counted per document.
_MAX_EVIDENCE = 3
_MIN_LIFT = 12
_TOP_TERMS_PER_DOCUMENT = 3


@dataclass(frozen=True)
class ToxicityLexicon:
    """Lexicon whose ``terms`` map words or phrases to weights. A trailing ``*`` marks a stem that matches any suffix."""

    terms: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -4.0
    slope: float = 10.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityLexicon:
        metadata = load_metadata(spark, path)
        return cls(**metadata | {"exceptions": tuple(metadata["exceptions"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lexicon as JSON so that moderators can review and edit its terms and exceptions."""
        write_json(spark, path, asdict(self))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each skeleton to (folded pattern, term) pairs. The term is None for exception phrases."""
        automaton = ahocorasick.Automaton()
        entry_terms = [*self.terms, *(None for _ in self.exceptions)]
        for term, pattern, key in zip(
            entry_terms,
            *folding.fold_with_skeletons([*self.terms, *self.exceptions]),
            strict=True,
        ):
            if term and term.endswith(STEM_WILDCARD):
                pattern, key = pattern[:-1], key[:-1]
            if key.strip():
                automaton.add_word(key, [*automaton.get(key, ()), (pattern, term)])
        automaton.make_automaton()
        return automaton

    def find(self, text: str, skeleton: str) -> list[str]:
        """Return the highest-weighted term at each match position in folded text, in order, skipping exception phrases."""
        best_matches: dict[int, tuple[float, str]] = {}
        excluded_positions: set[int] = set()
        for end, entries in (
            self._automaton.iter(skeleton) if len(self._automaton) else ()
        ):
            for pattern, term in entries:
                start = end + 1 - len(pattern)
                if not folding.matches_term(text[start : end + 1], pattern):
                    continue
                if term is None:
                    excluded_positions.update(range(start, end))
                else:
                    best_matches[start] = max(
                        best_matches.get(start, ()), (self.terms[term], term)
                    )
        return [
            term
            for start, (_, term) in sorted(best_matches.items())
            if start not in excluded_positions
        ]

    def match(self, batch: pa.RecordBatch) -> Columns:
        code_points, offsets = folding.fold_texts(batch["text"])
        matches = list(
            map(
                self.find,
                decode_code_points(code_points, offsets),
                decode_code_points(folding.to_skeleton(code_points), offsets),
            )
        )
        n_words = (
            np.add.reduceat(code_points == SPACE, offsets[:-1], dtype=np.int32) - 1
        )
        weights = np.array(
            [sum(self.terms[term] for term in terms) for terms in matches], float
        )
        return {
            "n_words": n_words,
            "matches": matches,
            "density": 100 * weights / (n_words + _LENGTH_PADDING),
        }


def _match_terms(
    docs: DataFrame, lexicon: ToxicityLexicon, *passthrough_cols: str
) -> DataFrame:
    schema = "n_words long, matches array<string>, density double"
    return map_batches(
        docs.select(*passthrough_cols, text_or_empty()),
        lexicon.match,
        schema,
        *passthrough_cols,
    )


def score_toxicity(
    docs: DataFrame, lexicon: ToxicityLexicon = ToxicityLexicon(SEED_TERMS)
) -> DataFrame:
    """Return each row's ``n_words``, term ``matches``, match ``density`` and toxicity ``score`` between 0 and 1."""
    inverse_odds = exp(-(lexicon.intercept + lexicon.slope * log1p("density")))
    return _match_terms(docs, lexicon, "doc_id").withColumn(
        "score", 1 / (1 + inverse_odds)
    )


def _term_evidence(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    code_points, offsets = folding.fold_texts(batch["text"])
    words = split_words(
        pa.array(
            decode_code_points(folding.decode_leet(code_points), offsets), pa.string()
        )
    )
    doc_indices = lengths_to_parent_indices(words.counts)
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    for stem_length in (0, *_STEM_LENGTHS):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length), STEM_WILDCARD, ""
        )
        terms = (stems if stem_length else words.vocabulary).dictionary_encode()
        doc_term_keys, term_freqs = count_values(
            doc_indices << 32 | terms.indices.to_numpy()[words.codes]
        )
        term_ids, in_toxic, capped_freqs = (
            doc_term_keys & 0xFFFFFFFF,
            is_toxic[doc_term_keys >> 32],
            np.minimum(term_freqs, _MAX_EVIDENCE),
        )
        increments = {
            "toxic_docs": in_toxic,
            "in_toxic": capped_freqs * in_toxic,
            "in_clean": capped_freqs * ~in_toxic,
        }
        counts = {
            name: np.bincount(term_ids, values, len(terms.dictionary)).astype(np.int64)
            for name, values in increments.items()
        }
        is_long_enough = pc.greater(pc.utf8_length(terms.dictionary), stem_length)
        yield pa.table({"term": terms.dictionary, **counts}).filter(is_long_enough)


def _count_terms(batch: pa.RecordBatch) -> Columns:
    term_counts = pa.concat_tables(_term_evidence(batch))
    return {
        name: term_counts[name].combine_chunks() for name in term_counts.column_names
    }


def _find_candidate_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the words and stems that are strongly overrepresented in toxic documents, mapped to their log lift."""
    partial_counts = map_batches(
        examples,
        _count_terms,
        "term string, toxic_docs long, in_toxic long, in_clean long",
    )
    term_counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    terms, (toxic_total, clean_total) = materialize_with_metrics(
        term_counts, F.sum("in_toxic"), F.sum("in_clean")
    )
    if not toxic_total or not clean_total:
        return {}
    # Additive smoothing: add a pseudocount of 1 to each term's clean count, or less if clean text is scarce.
    class_ratio = clean_total / toxic_total
    lift = col("in_toxic") / (
        (col("in_clean") + min(1.0, class_ratio / 8)) / class_ratio
    )
    candidates = terms.filter((col("toxic_docs") > 1) & (lift >= _MIN_LIFT)).select(
        "term", log(lift).alias("lift")
    )
    return dict(candidates.orderBy(desc("lift"), "term").take(max_terms))


def _weight_candidate_terms(
    examples: DataFrame, candidates: ToxicityLexicon
) -> dict[str, float]:
    """Weight each candidate by its smoothed precision, counting only toxic documents in which it is a top-ranked term.

    This discounts words that merely co-occur with real insults, for example in heavily duplicated text.
    """
    sort_keys = {term: (-weight, term) for term, weight in candidates.terms.items()}

    def flag_top_terms(batch: pa.RecordBatch) -> Columns:
        ranked_matches = [
            sorted(set(terms), key=sort_keys.get)
            for terms in candidates.match(batch)["matches"]
        ]
        terms = pa.array(ranked_matches, pa.list_(pa.string()))
        ranks = np.array(
            [rank for matches in ranked_matches for rank in range(len(matches))]
        )
        is_toxic = np.repeat(
            batch["toxic"].to_numpy(zero_copy_only=False), list_lengths(terms)
        )
        return {
            "term": terms.flatten(),
            "chosen": is_toxic & (ranks < _TOP_TERMS_PER_DOCUMENT),
            "toxic": is_toxic,
        }

    flags_by_term = map_batches(
        examples, flag_top_terms, "term string, chosen boolean, toxic boolean"
    ).groupBy("term")
    term_counts = flags_by_term.agg(
        count_if("chosen").alias("chosen"), count_if(~col("toxic")).alias("clean")
    )
    return dict(
        term_counts.filter("chosen > 0")
        .selectExpr("term", "chosen / (chosen + clean + 2)")
        .collect()
    )


def _fit_calibration(
    examples: DataFrame, lexicon: ToxicityLexicon
) -> tuple[float, float]:
    """Fit the intercept and slope on a density histogram by Newton's method, regularized toward their current values."""
    bins = _match_terms(examples, lexicon, "toxic", "weight").groupBy(
        F.round(log1p("density"), 2), "toxic"
    )
    log_density, labels, weights = np.array(
        sorted(bins.agg(F.round(F.sum("weight"), 3)).collect()), float
    ).T
    design = np.stack([np.ones_like(log_density), log_density], axis=1)
    prior = np.array([lexicon.intercept, lexicon.slope])
    coefs = prior.copy()
    l2_penalty = np.diag([0.5, 0.05])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (weights * (labels - probs)) - l2_penalty @ (
            coefs - prior
        )
        hessian = (design.T * weights * probs * (1 - probs)) @ design + l2_penalty
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1.0, np.abs(step).max())
    return float(coefs[0]), max(float(coefs[1]), 1.0)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: ToxicityLexicon = ToxicityLexicon(SEED_TERMS),
    examples_per_class: int = 20_000,
    max_terms: int = 20_000,
) -> ToxicityLexicon:
    """Extend and calibrate ``base_lexicon`` using ``labels`` (``doc_id``, ``toxic``) for a subset of ``docs``.

    Trains on at most ``examples_per_class`` full documents per class and adds at most ``max_terms`` terms.
    Rows with a null label or ID are dropped, and an ID with conflicting labels is treated as toxic.
    Returns ``base_lexicon`` unchanged if either class has no examples or no candidate terms are found.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    deduped_labels = labels_by_doc.agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = sample_per_class(
        deduped_labels, "toxic", "doc_id", examples_per_class
    )
    examples = build_lookup(sampled_labels, "doc_id").join(
        docs.select("doc_id", text_or_empty()), "inner"
    )
    candidates = _find_candidate_terms(examples, max_terms)
    if not candidates:
        return base_lexicon
    lexicon = replace(
        base_lexicon,
        terms={
            **base_lexicon.terms,
            **_weight_candidate_terms(
                examples, replace(base_lexicon, terms=candidates)
            ),
        },
    )
    intercept, slope = _fit_calibration(examples, lexicon)
    return replace(lexicon, intercept=intercept, slope=slope)
