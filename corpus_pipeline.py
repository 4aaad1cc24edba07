"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and all but the last preserve the schema. Each operator documents
how it handles null, empty and very long texts. Documents are filtered by id, so rows with a null id are
dropped and rows that share an id are deduplicated. Extra columns pass through regardless of their names,
and empty input produces empty output.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    raise_error,
    struct,
)

from cartilha.llm.corpus import one_per_id, without
from cartilha.llm.exact_dedup import find_exact_duplicates
from cartilha.llm.jaccard_join import JaccardJoin
from cartilha.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from cartilha.llm.packing import assemble_sequences
from cartilha.llm.queries import (
    held_out,
    packed_pieces,
    read_table,
    tokenize_into_pieces,
)
from cartilha.llm.secret_scan import redact_secrets
from cartilha.session import build_session
from cartilha.sources import storage

# Below 0.5 so that bilingual documents are kept.
MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or in which no known language reaches ``MIN_LANGUAGE_SHARE`` of the words.

    If there are no language labels to train on, only documents with no letters are dropped.
    """
    docs = one_per_id(docs, "doc_id", "text")
    model = train_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_rejected = (col("lang_pred") == UNDETERMINED) | (
        col("score") < MIN_LANGUAGE_SHARE
    )
    return without(
        docs, identify_languages(docs, model).filter(is_rejected).select("doc_id")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return without(
        one_per_id(docs, "doc_id", "text"),
        find_exact_duplicates(docs).filter("NOT kept").select("doc_id"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per connected component."""
    near_duplicates = (
        JaccardJoin(docs, width=5, threshold=0.8)
        .components()
        .filter("doc_id != component_id")
    )
    return without(one_per_id(docs, "doc_id", "text"), near_duplicates.select("doc_id"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changed. No documents are dropped."""
    redacted_df = redact_secrets(docs.select("text", struct("*").alias("row")))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("IF(text <=> row.text, row.n_chars, length(text))")
        )
    return redacted_df.select(inline(array(row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a 2,048-token sequence."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("sequence_packing", pack_sequences),
]


def _load_or_build(
    spark: SparkSession, output_dir: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table that ``<name>.json`` points to, building it first if needed.

    Each attempt writes to its own directory, and the pointer is written last.
    """
    relative_path = storage.read_json(spark, f"{output_dir}/{name}.json")
    if relative_path is None:
        attempt_dir = storage.ManagedFolder(spark, output_dir, name)
        build().write.mode("append").parquet(attempt_dir.path, compression="zstd")
        storage.write_json(
            spark,
            f"{output_dir}/{name}.json",
            relative_path := attempt_dir.path.removeprefix(f"{output_dir}/"),
        )
    return spark.read.parquet(f"{output_dir}/{relative_path}")


def run_stages(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Run all stages and return their results by name. Each is written as Parquet and read back by the next stage.

    A rerun resumes after the last fully written stage. Raises ``ValueError`` if ``output_dir`` was
    initialized from a different input directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    source = storage.qualify_path(spark, sf_dir)
    if (
        recorded_source := storage.read_json(spark, f"{output_dir}/source.json")
    ) is None:
        storage.write_json(spark, f"{output_dir}/source.json", source)
    elif recorded_source != source:
        raise ValueError(
            f"{output_dir} holds the stages of {recorded_source}, not of {source}"
        )
    results = {}
    for name, stage in STAGES:
        docs = results[name] = _load_or_build(
            spark, output_dir, name, partial(stage, spark, docs, sf_dir)
        )
    return results


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, and return the last stage's result.

    Stage outputs are written to ``output_dir``, or by default to a scratch directory deleted on application exit.
    """
    stages_dir = (
        output_dir
        or storage.ManagedFolder(spark, storage.get_checkpoint_dir(spark), "corpus")
        .until_exit()
        .path
    )
    return run_stages(spark, sf_dir, stages_dir)["sequence_packing"]


def write_sequences(
    spark: SparkSession, stages: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write the training sequences, each with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.

    Packing does not store token ids, so the texts are tokenized again here. The job fails if a piece's
    token id checksum differs from the one recorded during packing.
    """

    def build_sequences() -> DataFrame:
        pieces = tokenize_into_pieces(stages["secret_scan"]).select(
            "doc_id", "piece", "ids_crc32", "ids"
        )
        packed_pieces = stages["sequence_packing"].join(
            pieces.hint("merge"), ["doc_id", "piece", "ids_crc32"], "left"
        )
        mismatch_error = raise_error(
            lit("The tokenizer has changed since the documents were packed")
        )
        return assemble_sequences(
            packed_pieces.withColumn("ids", coalesce("ids", mismatch_error))
        )

    return _load_or_build(spark, output_dir, "sequences", build_sequences)


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages and sequences; name it again to resume",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores rather than on the submitted cluster",
    )
    args = parser.parse_args()
    spark = build_session(args.cores)
    stages = run_stages(spark, args.tables, args.output)
    outputs = stages | {"sequences": write_sequences(spark, stages, args.output)}
    print(json.dumps({name: df.count() for name, df in outputs.items()}))


if __name__ == "__main__":
    main()
