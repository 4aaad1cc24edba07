from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartilha.llm.batches import lengths_to_offsets
from cartilha.llm.tokenization import compile_lexicon, decode, encode
from cartilha.llm.transducer import Transducer, compile_transducer
from cartilha.llm.word_bpe import WordBpe
from tests.llm.support import documents, prose
from tests.support.spark import plan_of, values

FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "'",
        "the",
        "ing",
        "a" * 70,
        "12",
    ),
    *" \n\x00\x1c\x85\xa0İΣßé́한\U0001f600!",
]


@pytest.fixture(scope="module")
def path():
    return str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def own(path):
    return WordBpe(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def _look_up(tmp_path, entries, words):
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries))
    lexicon = Transducer(str(tmp_path / "lexicon"))
    ids, counts = lexicon.look_up(
        np.frombuffer(b"".join(words), np.uint8),
        lengths_to_offsets(list(map(len, words))),
    )
    return lexicon, [tuple(part) for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_transducer_shares_states_for_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ed": 3, b"ing": 4}
    entries = {
        stem + suffix: (stem_id, suffix_id)
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    lexicon, actual = _look_up(tmp_path, entries, [*entries, b"walk", b"walkeds", b"x"])
    assert actual == [*entries.values(), (), (), ()]
    assert lexicon.n_states == 9


@pytest.mark.parametrize("size", [0, 1, 500])
def test_transducer_matches_dict_lookup(tmp_path, size):
    rng = random.Random(size)
    words = [
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 7))) for _ in range(1_000)
    ]
    entries = {
        word: tuple(rng.choices(range(3), k=rng.randint(1, 4))) for word in words[:size]
    }
    assert _look_up(tmp_path, entries, words)[1] == [
        entries.get(word, ()) for word in words
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_and_decode_match_reference_tokenizer(own, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    ids = own.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert own.decode(ids).to_pylist() == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_all_fast_path_characters_match_reference_tokenizer(own, library):
    texts = [
        f"a{character}b {character}{character}.{character}1"
        for character in map(chr, range(0x260))
    ]
    assert own.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in library.encode_batch(texts)
    ]


def test_encodes_with_lexicon_and_decodes_without_shuffle(spark, own, library):
    rng = random.Random(5)
    texts = [
        None,
        "",
        " ",
        prose(rng, 40_000),
        prose(rng, 3_000).replace(" ", ""),
        *FRAGMENTS,
        *FRAGMENTS,
    ]
    docs_df = documents(spark, texts, rows=[(None, "the")] * 2)
    lexicon = compile_lexicon(docs_df, own, most_words=2_000)
    assert 50 < lexicon.n_words <= 2_000
    expected = [
        library.encode(text or "", add_special_tokens=False).ids
        for text in ["the", "the", *texts]
    ]
    for packed in (False, True):
        round_trip_df = decode(
            encode(docs_df, own, lexicon, packed).selectExpr("*", "ids AS encoded"), own
        )
        assert [
            row[1:] for row in values(round_trip_df, "doc_id", "encoded", "decoded")
        ] == [
            (
                np.array(ids, "<u4").tobytes() if packed else ids,
                library.decode(ids, skip_special_tokens=False),
            )
            for ids in expected
        ]
        assert "Exchange" not in plan_of(round_trip_df)


def test_decode_skips_null_and_unknown_ids(own):
    assert own.decode(pa.array([None, [0, None, -1, 99_999, 1]])).to_pylist() == [
        "",
        '! "',
    ]


def test_empty_input_with_empty_lexicon_returns_no_rows(spark, own):
    assert (
        encode(documents(spark), own, compile_lexicon(documents(spark), own)).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_type(path):
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(path.replace("word_bpe_49k", "byte_bpe_50k"))
