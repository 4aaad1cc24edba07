"""BPE encoding and decoding of a corpus, using a precompiled lexicon of its frequent words.

Each input row produces one output row, regardless of its ``doc_id`` or any duplicates. Null text is treated
as empty and yields no token IDs. Texts and words are never truncated. When pairs have equal merge rank, the
leftmost merges first. Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from cartilha.llm.batches import Columns, to_list_array, map_batches, lengths_to_offsets
from cartilha.llm.corpus import text_or_empty
from cartilha.llm.transducer import Transducer, compile_transducer
from cartilha.llm.word_bpe import WordBpe
from cartilha.sources import storage

_MAX_LEXICON_WORD_BYTES = 64
_PACKED_ID = np.dtype("<u4")
ID_BYTES = _PACKED_ID.itemsize


@dataclass(frozen=True)
class Lexicon:
    """Handle to a transducer file in shared storage. Spark distributes it to all executors, including replacements."""

    file_name: str
    n_words: int

    def open(self) -> Transducer:
        return Transducer(SparkFiles.get(self.file_name))


def count_words(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Return the ``count`` of each ``word``, pre-aggregating each batch before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenizer.words(batch["text"])
        return {
            "word": words.vocabulary,
            "count": np.bincount(words.codes, minlength=len(words.vocabulary)),
        }

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_batch, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(
    docs: DataFrame, tokenizer: WordBpe, most_words: int = 200_000
) -> Lexicon:
    """Compile the repeated words with relative frequency >= ``1 / most_words``, giving at most ``most_words`` entries.

    The lexicon is only an optimization: other words go through BPE merging, which produces the same token IDs.
    """
    spark = docs.sparkSession
    repeated_words = count_words(docs, tokenizer).filter("count > 1")
    word_counts, (total_count,) = storage.materialize_with_metrics(
        repeated_words, F.sum("count")
    )
    frequent_words = word_counts.filter(col("count") >= (total_count or 0) / most_words)
    words = (
        frequent_words.filter(octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
        .toArrow()["word"]
        .combine_chunks()
    )
    ids = map(tuple, tokenizer.ids_of_words(words).to_pylist())
    fst_bytes = compile_transducer(
        dict(zip(words.cast(pa.binary()).to_pylist(), ids, strict=True))
    )
    folder = storage.ManagedFolder(
        spark, storage.get_checkpoint_dir(spark), "lexicon"
    ).until_exit()
    lexicon = Lexicon(f"lexicon-{uuid.uuid4().hex}.fst", len(words))
    storage.write_bytes(spark, f"{folder.path}/{lexicon.file_name}", fst_bytes)
    spark.sparkContext.addFile(
        storage.qualify_path(spark, f"{folder.path}/{lexicon.file_name}")
    )
    return lexicon


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    values = id_lists.values.to_numpy().astype(_PACKED_ID)
    offsets = id_lists.offsets.to_numpy() * ID_BYTES
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    rows = packed.fill_null(b"")
    values = np.frombuffer(b"".join(rows.to_pylist()), _PACKED_ID).astype(np.int32)
    return to_list_array(
        values, lengths_to_offsets(pc.binary_length(rows).to_numpy() // ID_BYTES)
    )


def encode(
    docs: DataFrame,
    tokenizer: WordBpe,
    lexicon: Lexicon | None = None,
    packed: bool = False,
) -> DataFrame:
    """Tokenize each row's text without a shuffle, returning ``doc_id`` and ``ids``.

    ``ids`` is an array or, if ``packed``, the binary format used for training: little-endian unsigned 32-bit integers.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = tokenizer.encode(batch["text"], lexicon and lexicon.open())
        return {"ids": _pack_ids(ids) if packed else ids}

    schema = "ids binary" if packed else "ids array<int>"
    return map_batches(
        docs.select("doc_id", text_or_empty()), encode_batch, schema, "doc_id"
    )


def decode(encoded: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Replace array or packed ``ids`` with ``decoded`` text, preserving other columns. Null ``ids`` are treated as empty."""

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = batch["ids"]
        return {
            "decoded": tokenizer.decode(
                ids if pa.types.is_list(ids.type) else _unpack_ids(ids)
            )
        }

    return map_batches(
        encoded, decode_batch, "decoded string", *encoded.drop("ids", "decoded").columns
    )
