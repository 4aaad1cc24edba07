"""Corpus operators configured with production parameters, each run on a full table from an input directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, crc32, length, sha2, size

from cartilha.llm import packing, pseudonyms, tokenization
from cartilha.llm.embedding_dedup import find_near_duplicate_vectors
from cartilha.llm.exact_dedup import find_exact_duplicates
from cartilha.llm.jaccard_join import JaccardJoin
from cartilha.llm.language_id import identify_languages, train_language_model
from cartilha.llm.toxicity import learn_lexicon, score_toxicity
from cartilha.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    seed_labels,
    train_url_model,
)
from cartilha.llm.word_bpe import WordBpe
from cartilha.session import tune_session
from cartilha.sources.storage import scale_shuffle_partitions_for

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
TOXICITY_THRESHOLD = 0.3

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Spark config key for the pseudonymization secret. If unset, a publicly known key is used, which does not protect PII.
PSEUDONYM_SECRET_CONF = "spark.cartilha.pseudonyms.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    scale_shuffle_partitions_for(tune_session(spark), path)
    return spark.read.parquet(path)


def held_out() -> Column:
    """Flag the 25% of documents that are held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def load_word_tokenizer(folder: str | None = None) -> WordBpe:
    """Load the production tokenizer from ``folder``, falling back to the TOKENIZER_DIR environment variable."""
    return WordBpe(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and keep the last of each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label by cosine similarity >= 0.93 and keep the first of each cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to a boosted-tree classifier for abusive URLs."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, train_url_model(seed_labels(pages)), URL_RULES)


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, returning each piece's ``ids`` and their checksum."""
    pieces = packing.split_into_pieces(
        tokenization.encode(docs, load_word_tokenizer(), packed=True),
        SEQUENCE_TOKENS,
        SEPARATOR_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return the sequence assignment of each document piece, with a checksum in place of its token IDs."""
    return packing.pack(tokenize_into_pieces(docs).drop("ids"), SEQUENCE_TOKENS)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2,048 tokens as possible."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "n_switches")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_word_tokenizer()
    encoded = tokenization.encode(
        docs, tokenizer, tokenization.compile_lexicon(docs, tokenizer), packed=True
    )
    summary_cols = {
        "n_tokens": (length("ids") / tokenization.ID_BYTES).cast("long"),
        "ids_sha256": sha2("ids", 256),
    }
    decoded = tokenization.decode(encoded.withColumns(summary_cols), tokenizer)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the values of each PII kind."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = pseudonyms.pseudonymise(
        docs, spark.conf.get(PSEUDONYM_SECRET_CONF, "public key for rehearsals")
    )
    n_pii = size("pii")
    counts = (
        (n_pii - size(array_remove("pii.kind", kind))).alias(f"n_{kind}")
        for kind in pseudonyms.PII_KINDS
    )
    return pseudonymized.select("doc_id", "text", n_pii.alias("n_pii"), *counts)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a weighted lexicon on the labels of 75% of the documents and score every document with it."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, learn_lexicon(docs, labels.filter(~held_out())))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out(),
        "score",
        predicted,
        size("matches").cast("long").alias("n_matches"),
    )
