"""Validate corpus queries on generated tables against SQL definitions, reference implementations or held-out labels."""

from __future__ import annotations

import os
import zlib
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from cartilha.definitions import load_definition
from cartilha.llm import queries
from tests.support.sql import assert_same_rows

QUERIES_WITH_SQL = ("jaccard_join", "exact_dedup", "embedding_dedup")
OTHER_QUERIES = tuple(
    "url_filter language_id toxicity secret_scan pii_pseudonyms bpe_round_trip sequence_packing".split()
)


@pytest.fixture(scope="module")
def engine(spark, data_root):
    """Yield a DuckDB connection with the input tables and each query result registered as ``<name>_result``."""
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection, ThreadPoolExecutor(4) as pool:
        for table in ("documents", "embeddings", "labels", "pages"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        results = pool.map(
            lambda name: getattr(queries, name)(spark, str(data_dir)).toArrow(),
            QUERIES_WITH_SQL + OTHER_QUERIES,
        )
        for name, result in zip(QUERIES_WITH_SQL + OTHER_QUERIES, results, strict=True):
            connection.register(f"{name}_result", result)
        yield connection


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )


@pytest.fixture(scope="module")
def ids(engine, tokenizer):
    texts = dict(
        engine.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )
    return dict(
        zip(
            texts,
            (encoding.ids for encoding in tokenizer.encode_batch(list(texts.values()))),
            strict=True,
        )
    )


def _as_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(engine, name):
    assert_same_rows(
        engine.sql(f"FROM {name}_result").to_arrow_table(),
        engine.sql(load_definition(name)).to_arrow_table(),
    )


def test_language_id_accuracy_on_held_out_data(engine):
    accuracy_sql = "SELECT avg((lang = lang_pred)::INT) FROM language_id_result JOIN documents USING (doc_id) WHERE held_out"
    assert engine.sql(accuracy_sql).fetchall()[0][0] > 0.99
    folds = engine.sql("SELECT doc_id, held_out FROM language_id_result").fetchall()
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out in folds
    )


def test_toxicity_f1_on_held_out_data(engine):
    f1_sql = "SELECT 2 * sum(toxic * predicted) / sum(toxic + predicted) FROM toxicity_result JOIN labels USING (doc_id)"
    assert engine.sql(f"{f1_sql} WHERE held_out").fetchall()[0][0] > 0.9


def test_secret_counts_and_digest_match_spans(engine):
    rows = engine.sql(
        "SELECT n_assign, n_access, n_hex, base_sha256, spans FROM secret_scan_result"
    ).fetchall()
    for *counts, digest, spans in rows:
        base_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )
        assert counts == [
            base_spans.count(kind) for kind in ("assign", "access", "hex")
        ]
        assert digest == sha256(base_spans.encode()).hexdigest()
    assert any(row[0] for row in rows)


def test_documents_change_if_and_only_if_they_contain_pii(engine):
    changed_sql = "SELECT DISTINCT n_pii > 0, a.text != b.text FROM pii_pseudonyms_result a JOIN documents b USING (doc_id)"
    assert sorted(engine.sql(changed_sql).fetchall()) == [(False, False), (True, True)]


def test_tree_model_blocks_abusive_hosts_without_matching_rule(engine):
    verdicts_sql = "SELECT DISTINCT verdict FROM url_filter_result WHERE rule IS NULL"
    assert engine.sql(f"{verdicts_sql} AND host LIKE '%casino%'").fetchall() == [
        ("block",)
    ]
    assert ("allow",) in engine.sql(verdicts_sql).fetchall()


def test_bpe_round_trip_digests_match_reference_tokenizer(engine, tokenizer, ids):
    assert sorted(engine.sql("FROM bpe_round_trip_result").fetchall()) == [
        (
            doc_id,
            len(token_ids),
            sha256(_as_bytes(token_ids)).hexdigest(),
            sha256(tokenizer.decode(token_ids, False).encode()).hexdigest(),
        )
        for doc_id, token_ids in sorted(ids.items())
    ]


def test_packed_pieces_match_token_checksums_and_fill_sequences(engine, ids):
    assert sorted(
        engine.sql(
            "SELECT doc_id, start, ids_crc32 FROM sequence_packing_result"
        ).fetchall()
    ) == [
        (doc_id, start, zlib.crc32(_as_bytes([*token_ids, 0][start : start + 2_048])))
        for doc_id, token_ids in sorted(ids.items())
        for start in range(0, len(token_ids) + 1, 2_048)
    ]
    fill_ratio_sql = "SELECT sum(length) / 2048 / count(DISTINCT sequence_id) FROM sequence_packing_result"
    assert engine.sql(fill_ratio_sql).fetchall()[0][0] > 0.995
