"""Normalisation of obfuscated text: homoglyphs, leetspeak, accents and invisible characters.

Folding has two levels. ``fold_texts`` removes differences that never distinguish words, such as case and homoglyphs.
``to_skeleton`` also merges ambiguous characters: an accent may be obfuscation or form a different word, and
``1`` may be ``i`` or ``l``. Terms are searched for in the skeleton, and matches are verified with ``matches_term``.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.words import SPACE, CharacterMap, code_points, decode_code_points

# Cyrillic and Greek letters that look like Latin ones.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВьβΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# The letters that each digit or symbol can represent, most common first.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
}
_INVISIBLE = "\0"
_MAX_SYMBOL_RUN = 2


def _fold_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or 0x300 <= ord(character) < 0x370:
        return _INVISIBLE
    normalised = (
        nfkc
        if len(nfkc := unicodedata.normalize("NFKC", character)) == 1
        else character
    )
    lower = _HOMOGLYPH_TO_LATIN.get(normalised, normalised.lower()[0])
    return (
        _HOMOGLYPH_TO_LATIN.get(lower, lower)
        if normalised.isalnum()
        or normalised in _LEET_SUBSTITUTIONS
        or category[0] == "M"
        else " "
    )


def _candidate_letters(character: str) -> str:
    return (
        _LEET_SUBSTITUTIONS.get(character) or unicodedata.normalize("NFD", character)[0]
    )


def _skeleton_character(character: str) -> str:
    letter = _candidate_letters(character)[0]
    return letter.replace("l", "i") if letter.isascii() else character


_FOLD_MAP = CharacterMap(_fold_character)
to_skeleton = CharacterMap(_skeleton_character)
decode_leet = CharacterMap(
    lambda character: _LEET_SUBSTITUTIONS.get(character, character)[0]
)


def _find_punctuation(points: np.ndarray) -> np.ndarray:
    """Return the positions of symbols that are not leetspeak: long symbol runs, and ``!`` at a word boundary."""
    positions = np.flatnonzero(
        (points == ord("@")) | (points == ord("$")) | (points == ord("!"))
    )
    run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    run_lengths = np.diff(run_starts, append=len(positions))
    at_boundary = (points[positions[run_starts] - 1] == SPACE) | (
        points[positions[run_starts] + run_lengths] == SPACE
    )
    is_exclamation = np.repeat(at_boundary, run_lengths) & (
        points[positions] == ord("!")
    )
    return positions[
        np.repeat(run_lengths > _MAX_SYMBOL_RUN, run_lengths) | is_exclamation
    ]


def fold_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the folded texts as code points and offsets, with exactly one space before and after every word."""
    composed = pa.array(
        [unicodedata.normalize("NFC", text) for text in texts.to_pylist()], pa.string()
    )
    points, offsets = code_points(pc.binary_join_element_wise(" ", composed, " ", ""))
    points = _FOLD_MAP(points)
    invisible_positions = np.flatnonzero(points == ord(_INVISIBLE))
    points = np.delete(points, invisible_positions)
    offsets = offsets - np.searchsorted(invisible_positions, offsets)
    points[_find_punctuation(points)] = SPACE
    is_extra_space = (points == SPACE) & (np.roll(points, 1) == SPACE)
    is_extra_space[offsets[:-1]] = False
    return points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def fold_with_skeletons(texts: list[str]) -> tuple[list[str], list[str]]:
    """Return the folded forms and skeletons of a small list of texts."""
    points, offsets = fold_texts(pa.array(texts, pa.string()))
    return decode_code_points(points, offsets), decode_code_points(
        to_skeleton(points), offsets
    )


def matches_term(candidate: str, term: str) -> bool:
    """Check whether folded text with the same skeleton as ``term`` matches it. Text without letters must be identical."""
    if candidate == term:
        return True
    all_match = all(
        expected == actual or expected in _candidate_letters(actual)
        for actual, expected in zip(candidate, term, strict=True)
    )
    return all_match and any(map(str.isalpha, candidate))
