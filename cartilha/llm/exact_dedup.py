"""Exact deduplication using a sharded cuckoo-filter index that supports inserts and deletes.

Texts are duplicates if they are identical after ASCII lowercasing. Only an eight-byte key per document is
sent to the filters. A miss guarantees that a text is new, so only the hits are grouped by digest and
compared in full.

Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped and repeated ids
are deduplicated (see ``corpus.one_per_id``). Other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    raise_error,
    sha2,
    shiftright,
    when,
    xxhash64,
)

from cartilha.llm.batches import (
    Columns,
    pack_by_bucket,
    unpack_int64,
    map_batches,
    map_buckets,
    count_values,
)
from cartilha.llm.columns import lower_ascii
from cartilha.llm.corpus import (
    bucket_count,
    build_lookup,
    one_per_id,
    filter_by_ids,
    load_metadata,
    text_or_empty,
    without,
)
from cartilha.llm.cuckoo import CuckooFilter, Shard
from cartilha.operators.frames import create_local_df
from cartilha.sources import storage

_KEYS_PER_SHARD = 500_000
_SHARD_SCHEMA = "bucket long, slots binary, keys binary, hits array<long>"

# The filters use the low bits of a key, so shard on the high bits.
_SHARD_SHIFT = 40


def _hash_documents(docs_df: DataFrame) -> DataFrame:
    valid_df = one_per_id(docs_df.select("doc_id", text_or_empty()), "doc_id", "text")
    hashed_df = valid_df.withColumn("text", lower_ascii(col("text"))).withColumn(
        "text_sha256", sha2("text", 256)
    )
    return hashed_df.withColumn("key", xxhash64("text_sha256"))


def _partition_keys(n_shards: int, batch: pa.RecordBatch) -> Columns:
    # Two occurrences are enough to register a hit, so cap heavily duplicated keys at two per batch.
    keys, counts = count_values(batch["key"].to_numpy())
    keys = np.repeat(keys, np.minimum(counts, 2))
    return pack_by_bucket((keys >> _SHARD_SHIFT) % n_shards, keys=keys)


def _update_shard(
    admit: bool, bucket: int, stored: pa.Table, dealt: pa.Table
) -> Columns:
    keys = np.sort(unpack_int64(dealt["keys"]))
    cuckoo = (
        CuckooFilter(stored["slots"][0].as_py())
        if len(stored)
        else CuckooFilter.with_room_for(len(keys))
    )
    shard = Shard(
        cuckoo,
        unpack_int64(stored["keys"]),
        stored["hits"].combine_chunks().flatten().to_numpy(),
    )
    if admit:
        shard.admit(keys)
    else:
        shard.retire(keys)
    return {
        "bucket": [bucket],
        "slots": [bytes(shard.cuckoo)],
        "keys": [shard.keys.tobytes()],
        "hits": [shard.hits],
    }


def _probe_shard(_: int, stored: pa.Table, dealt: pa.Table) -> Columns:
    keys, _ = count_values(unpack_int64(dealt["keys"]))
    return {
        "key": (
            keys[CuckooFilter(stored["slots"][0].as_py()).contains(keys)]
            if len(stored)
            else []
        )
    }


def _group_by_digest(content_df: DataFrame) -> DataFrame:
    """Return one row per distinct text. Partial aggregation merges any number of duplicates before the shuffle."""
    return content_df.groupBy("text_sha256", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("size")
    )


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of a corpus's live documents. Updates return a new index and leave this one usable.

    ``shards`` holds the filters and their keys, ``entries`` each document's digest, and ``content`` its
    normalised text, which is read from the source tables until the index is saved.
    """

    n_shards: int
    shards: DataFrame
    entries: DataFrame
    content: DataFrame

    @classmethod
    def of(cls, docs_df: DataFrame, n_shards: int | None = None) -> DigestIndex:
        """Index ``docs_df``. If the index will grow substantially, allow one shard per 500,000 expected documents."""
        content_df = _hash_documents(docs_df)
        entries_df, (n_docs,) = storage.materialize_with_metrics(
            content_df.drop("text"), count("*")
        )
        empty_shards_df = create_local_df(docs_df.sparkSession, [], _SHARD_SCHEMA)
        index = cls(
            n_shards or bucket_count(docs_df, n_docs, _KEYS_PER_SHARD),
            empty_shards_df,
            entries_df,
            content_df,
        )
        return replace(
            index,
            shards=index._updated(entries_df, admit=True),
            content=index._bucketed(content_df),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        metadata = load_metadata(spark, f"{path}/index.json")
        content_df = spark.read.schema(metadata["content"]).parquet(f"{path}/content")
        shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        return cls(
            metadata["n_shards"],
            shards_df,
            content_df.drop("text", "bucket"),
            content_df,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, with the texts partitioned by shard."""
        self.shards.write.parquet(f"{path}/shards")
        bucketed_df = self.content.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "key"
        )
        bucketed_df.write.partitionBy("bucket").parquet(f"{path}/content")
        metadata = {
            "n_shards": self.n_shards,
            "content": self.content.schema.toNullable().toDDL(),
        }
        storage.write_json(self.content.sparkSession, f"{path}/index.json", metadata)

    def insert(self, docs_df: DataFrame) -> DigestIndex:
        """Upsert documents by ``doc_id``. A filter that overflows is rebuilt with more capacity."""
        content_df = _hash_documents(docs_df)
        entries_df = storage.materialize(content_df.drop("text"))
        base_index = self.delete(entries_df)
        return replace(
            base_index,
            shards=base_index._updated(entries_df, admit=True),
            entries=base_index.entries.unionByName(entries_df),
            content=base_index.content.unionByName(self._bucketed(content_df)),
        )

    def delete(self, docs_df: DataFrame) -> DigestIndex:
        """Delete documents by ``doc_id``, ignoring unknown ids. A filter key is removed once no document has it."""
        ids_df = docs_df.select("doc_id").distinct()
        remaining_df = without(self.entries, ids_df)
        affected_keys_df = filter_by_ids(self.entries, ids_df).select("key").distinct()
        orphaned_keys_df = affected_keys_df.join(
            remaining_df.select("key").distinct(), "key", "left_anti"
        )
        shards_df = self._updated(orphaned_keys_df, admit=False)
        return replace(
            self,
            shards=shards_df,
            entries=remaining_df,
            content=without(self.content, ids_df),
        )

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each document whose text is already indexed, with the matching ``keep_id``.

        Only the filters are read from the shards, at two bytes per slot.
        """
        content_df = _hash_documents(docs_df)
        hit_keys_df = map_buckets(
            self.shards.select("bucket", "slots"),
            self._dealt(content_df),
            _probe_shard,
            "key long",
        )
        hit_lookup = build_lookup(self._bucketed(hit_keys_df), "bucket", "key")
        indexed_df = _group_by_digest(hit_lookup.join(self.content, "left_semi"))
        candidates_df = hit_lookup.join(self._bucketed(content_df), "left_semi")
        return (
            build_lookup(indexed_df, "text_sha256", "text")
            .join(candidates_df, "inner")
            .select("doc_id", "keep_id")
        )

    def groups(self) -> DataFrame:
        """Return each document's ``keep_id`` (largest id with its text), ``group_size``, ``kept`` and ``text_sha256``."""
        hit_lookup = build_lookup(
            self.shards.select(explode("hits").alias("key")), "key"
        )
        candidates_df = filter_by_ids(
            self.content, hit_lookup.join(self.entries, "left_semi").select("doc_id")
        )
        collision_error = raise_error(
            lit("Two different texts have the same SHA-256 digest")
        )
        group_size = when(count("*") == 1, F.max("size")).otherwise(collision_error)
        verified_df = (
            _group_by_digest(candidates_df)
            .groupBy("text_sha256")
            .agg(F.max("keep_id").alias("last"), group_size.alias("size"))
        )
        keep_id = coalesce("last", "doc_id")
        return (
            build_lookup(verified_df, "text_sha256")
            .join(self.entries)
            .select(
                "doc_id",
                keep_id.alias("keep_id"),
                coalesce("size", lit(1)).alias("group_size"),
                (keep_id == col("doc_id")).alias("kept"),
                "text_sha256",
            )
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", pmod(shiftright("key", _SHARD_SHIFT), lit(self.n_shards))
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return map_batches(
            df.select("key"),
            partial(_partition_keys, self.n_shards),
            "bucket long, keys binary",
        )

    def _updated(self, df: DataFrame, admit: bool) -> DataFrame:
        return storage.materialize(
            map_buckets(
                self.shards,
                self._dealt(df),
                partial(_update_shard, admit),
                _SHARD_SCHEMA,
            )
        )


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Index ``docs_df`` and return ``DigestIndex.groups``: one row per document, including those not kept."""
    return DigestIndex.of(docs_df).groups()
