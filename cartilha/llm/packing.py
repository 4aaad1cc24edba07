"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

The bin-packing plan is computed for the whole corpus from the length histogram, whose row count is bounded
by the sequence capacity. Each piece is then assigned a slot by its rank among pieces of the same length.

Null or empty ids are treated as an empty document, which still gets a separator. Pieces of equal length are
ranked by a hash and their identifiers, so the result is independent of row order. Duplicate rows are packed
once per occurrence, and a null ``doc_id`` is treated like any other. Other columns are ignored, and empty
input produces empty output.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from cartilha.llm.bin_plan import BinPattern, plan_bins
from cartilha.llm.columns import let
from cartilha.llm.corpus import bucket_count
from cartilha.llm.tokenization import ID_BYTES
from cartilha.operators.frames import create_local_df
from cartilha.sources.storage import materialize

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, first_sequence long, copies long, base long, dominant boolean"


def split_into_pieces(encoded: DataFrame, capacity: int, separator: int) -> DataFrame:
    """Append the separator to each document's binary ``ids`` and split them into pieces of ``capacity`` tokens.

    Only the last piece of a document may be shorter.
    """
    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(separator.to_bytes(ID_BYTES, "little"))
    )
    step = lit(capacity * ID_BYTES)

    def split_ids(ids: Column) -> Column:
        return transform(
            sequence(lit(1), F.length(ids), step),
            lambda start: substring(ids, start, step),
        )

    return encoded.select(
        "doc_id", posexplode(let(terminated_ids, split_ids)).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def _slots(patterns: Iterable[BinPattern]) -> Iterator[tuple]:
    """Yield a slot row for each length in each pattern, with its rank range, first sequence and base offset."""
    next_rank, first_sequence = Counter(), 0
    for n_bins, content, dominant in patterns:
        base_offset = 0
        for length, copies in content:
            yield length, next_rank[length], next_rank[
                length
            ] + n_bins * copies, first_sequence, copies, base_offset, dominant
            next_rank[length] += n_bins * copies
            base_offset += length * copies
        first_sequence += n_bins


def _rank_pieces(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are salted into buckets to avoid a skewed sort."""
    bucket_size = max(1, sum(histogram.values()) // (4 * bucket_count(pieces)))
    buckets_per_length = [
        (length, count // bucket_size + 1) for length, count in histogram.items()
    ]
    bucketed = pieces.join(
        broadcast(
            create_local_df(
                pieces.sparkSession, buckets_per_length, "length long, buckets long"
            )
        ),
        "length",
    )
    bucketed = bucketed.withColumn(
        "bucket", pmod(xxhash64("doc_id", "piece"), "buckets")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
        )
        - 1
    )
    return bucketed.join(offsets, ["length", "bucket"]).withColumn(
        "rank", col("earlier") + rank_in_bucket
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``; ``dominant`` flags those placed by the dominance reduction.

    Requires ``doc_id``, ``piece`` and ``length``, and raises ``ValueError`` for a length that no sequence can hold.
    Other columns are passed through, except those named like the new columns, which are replaced.
    """
    payload = pieces.drop("sequence_id", "offset", "dominant")
    materialized = materialize(
        payload.select("doc_id", "piece", "length", struct("*").alias("row"))
    )
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    # Small enough to broadcast: a few patterns per length, each with at most sqrt(2 * capacity) distinct lengths.
    slots = broadcast(
        create_local_df(
            pieces.sparkSession, _slots(plan_bins(histogram, capacity)), _SLOT_SCHEMA
        )
    )
    assigned = (
        _rank_pieces(materialized, histogram)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "base + (rank - first_rank) % copies * length AS offset",
        "dominant",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )
