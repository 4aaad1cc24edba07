"""Test the pipeline stages on a corpus with injected edge cases. The credential is fake."""

from __future__ import annotations

import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import SYLLABLES, documents, prose
from tests.support.spark import stopping_at, values


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(18)
    clean_texts = [
        prose(rng, 200, language) for _ in range(15) for language in SYLLABLES
    ]
    edge_cases = {
        30: None,
        31: "",
        32: "123 !!!",
        33: "другой язык",
        34: clean_texts[0].upper(),
        36: clean_texts[2] + " kra",
        38: f"{prose(rng, 100)} password = 'not-a-real-one' é",
        40: prose(rng, 30_000),
    }
    docs_df = documents(
        spark,
        clean_texts,
        rows=[*edge_cases.items(), (4, clean_texts[4]), (None, prose(rng, 50))],
    )
    lang = expr(
        "CASE WHEN doc_id IN (6, 33) THEN NULL WHEN doc_id % 2 = 0 THEN 'north' ELSE 'south' END"
    )
    n_chars = F.length("text").cast("long")
    return docs_df.withColumns(
        {"lang": lang, "source": lit(None).cast("string"), "n_chars": n_chars}
    )


def test_interrupted_run_resumes_and_each_stage_produces_expected_output(
    spark, corpus, tmp_path
):
    corpus.write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = tmp_path / "output"
    with stopping_at("corpus_pipeline.redact_secrets"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert len(list(output_dir.glob("language_id-*"))) == 1

    expected_ids = set(range(30)) | {34, 36, 38, 40}
    for stage_name, dropped_ids in (
        ("language_id", ()),
        ("exact_dedup", [0]),
        ("jaccard_join", [36]),
        ("secret_scan", ()),
    ):
        stage_df = spark.read.parquet(
            str(
                output_dir
                / json.loads(Path(output_dir, f"{stage_name}.json").read_text())
            )
        )
        expected_ids -= set(dropped_ids)
        assert (
            values(stage_df, "doc_id") == sorted(expected_ids)
            and stage_df.dtypes == corpus.dtypes
        )
    (redacted_row,) = stage_df.subtract(corpus).collect()
    assert redacted_row.text.endswith(
        " password = '[SECRET]' é"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert (
        set(values(packed_df, "doc_id")) == expected_ids
        and packed_df.filter("offset + length > 2048").isEmpty()
    )
    assert set(values(packed_df.filter("piece > 0"), "doc_id")) == {40}


def test_rejects_checkpoints_from_different_input(spark, corpus, tmp_path):
    for name in ("first", "second"):
        corpus.limit(1).write.parquet(str(tmp_path / name / "documents.parquet"))
    with stopping_at("corpus_pipeline.one_per_id"):
        corpus_pipeline.run(spark, str(tmp_path / "first"), str(tmp_path / "output"))
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run(spark, str(tmp_path / "second"), str(tmp_path / "output"))


def test_written_sequences_match_document_token_ids(spark, tmp_path):
    texts = [
        None,
        "kra stu",
        *(prose(random.Random(19), length) for length in (100, 300, 3_000)),
    ]
    docs_df = documents(spark, texts)
    stages = {
        "secret_scan": docs_df,
        "sequence_packing": corpus_pipeline.pack_sequences(spark, docs_df, ""),
    }
    with pytest.raises(Exception, match="tokenizer has changed"):
        corpus_pipeline.write_sequences(
            spark,
            stages | {"secret_scan": documents(spark, texts[::-1])},
            str(tmp_path),
        )
    actual = [
        (doc_id, ids.tolist())
        for row in corpus_pipeline.write_sequences(
            spark, stages, str(tmp_path)
        ).collect()
        for doc_id, ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:]),
            strict=True,
        )
    ]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert sorted(actual) == sorted(
        (doc_id, ids[start : start + 2_048])
        for doc_id, ids in enumerate(encoded_docs)
        for start in range(0, len(ids), 2_048)
    )


def test_language_filter_on_unlabelled_input_drops_only_documents_without_letters(
    spark, corpus
):
    unlabelled_df = corpus.filter("doc_id >= 30").withColumn(
        "lang", lit(None).cast("string")
    )
    assert values(
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, ""), "doc_id"
    ) == [33, 34, 36, 38, 40]


def test_empty_corpus_returns_no_sequences(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
