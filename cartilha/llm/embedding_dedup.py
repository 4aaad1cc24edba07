"""Exact near-duplicate search over embeddings, using tiled int8 matrix products.

Each unit vector ``u`` is quantised to ``q = scale * codes`` and stored with its error ``e = |u - q|``. By the
Cauchy-Schwarz inequality, cosine similarity is at most ``q1 . q2 + e1 + e2 + e1 * e2``, so pairs whose
upper bound is below the threshold are pruned. Only the remaining pairs are computed in double precision.

Each label's vectors are hash-partitioned into blocks, and each pair of blocks is a tile processed by one task.
Only the codes are replicated to every tile of their block; a full vector is shuffled only to the tiles where
it has a candidate match. A tile emits one row per vector, never per pair. Because the search is exact,
the number of tiles grows quadratically with a label's distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cartilha.llm.batches import (
    Columns,
    list_lengths,
    map_batches,
    map_groups,
    lengths_to_offsets,
)
from cartilha.llm.components import connected_components, merge_roots, with_components
from cartilha.llm.corpus import (
    bucket_count,
    build_lookup,
    one_per_id,
    with_representatives,
)
from cartilha.sources.storage import materialize

_GROUP_KEY = ["label", "dimension"]
_TILE_KEY = [*_GROUP_KEY, "row_block", "column_block"]
_QUANTISED_SCHEMA = (
    "dimension int, digest binary, codes binary, scale double, error double"
)
_LINKS_SCHEMA = "representative long, links long, root long"

_MAX_CODE = 127
# Dot products of codes are exact in single precision up to this many dimensions.
_MAX_FLOAT32_DIMENSIONS = 2**24 // _MAX_CODE**2
# Tolerances well above the floating-point rounding error of the bound itself.
_SLACK, _SINGLE_PRECISION_SLACK = 1e-9, 1e-5
_CELLS_PER_CHUNK = 1 << 19
# Per-block size limits imposed by task memory.
_MOST_VECTORS, _MOST_COMPONENTS = 1 << 16, 1 << 22


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened, rescaled values and vector offsets. Power-of-two scaling is exact and keeps squares in range."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = list_lengths(vectors)
    offsets = lengths_to_offsets(lengths)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, lengths)), offsets


def quantise(batch: pa.RecordBatch) -> Columns:
    """L2-normalise each ``embedding`` and quantise it to int8 ``codes``, with their ``scale`` and ``error`` norm."""
    values, offsets = _rescale_vectors(batch["embedding"])
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    spans = list(pairwise(offsets))
    normalised = values / np.repeat(
        np.sqrt(np.add.reduceat(values**2, starts)), lengths
    )
    scale = np.maximum.reduceat(np.abs(normalised), starts) / _MAX_CODE
    element_scales = np.repeat(scale, lengths)
    codes = np.rint(normalised / element_scales).astype(np.int8)
    return {
        "dimension": lengths,
        "digest": [xxhash.xxh3_128_digest(values[start:end]) for start, end in spans],
        "codes": [codes[start:end].tobytes() for start, end in spans],
        "scale": scale,
        "error": np.sqrt(
            np.add.reduceat((normalised - codes * element_scales) ** 2, starts)
        ),
    }


def _error_bound(error: np.ndarray, other_error: np.ndarray) -> np.ndarray:
    return error + other_error + error * other_error


def _iter_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs whose cosine similarity may reach the threshold, one tile chunk at a time."""
    codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    codes = codes.astype(
        np.float32 if codes.shape[1] <= _MAX_FLOAT32_DIMENSIONS else np.float64
    )
    scale, error, block = (
        tile[name].to_numpy() for name in ("scale", "error", "block")
    )
    row_block = tile["row_block"][0].as_py()
    column_block = tile["column_block"][0].as_py()
    rows = np.flatnonzero(block == row_block)
    columns = np.flatnonzero(block == column_block)
    column_codes = codes[columns].T
    column_scales = scale[columns].astype(np.float32)
    for chunk in np.array_split(rows, len(rows) * len(columns) // _CELLS_PER_CHUNK + 1):
        # Prune most pairs in single precision, conservatively using the tile's maximum error for every column.
        products = codes[chunk] @ column_codes
        cutoffs = (
            threshold
            - _error_bound(error[chunk], error.max())
            - _SINGLE_PRECISION_SLACK
        ) / scale[chunk]
        row_idx, column_idx = np.divmod(
            np.flatnonzero(
                products * column_scales >= cutoffs[:, None].astype(np.float32)
            ),
            len(columns),
        )
        left, right = chunk[row_idx], columns[column_idx]
        upper_bound = products[row_idx, column_idx] * scale[left] * scale[
            right
        ] + _error_bound(error[left], error[right])
        is_candidate = (upper_bound >= threshold - _SLACK) & (
            (left < right) | (row_block != column_block)
        )
        yield left[is_candidate], right[is_candidate]


def _find_candidates(threshold: float, tile: pa.Table) -> Columns:
    """Return the vectors that have at least one candidate match in the tile."""
    is_candidate = np.zeros(len(tile), bool)
    for left, right in _iter_candidate_pairs(tile, threshold):
        is_candidate[left] = is_candidate[right] = True
    return dict(zip(tile.column_names, tile.filter(is_candidate).columns, strict=True))


def _verify_candidates(threshold: float, tile: pa.Table) -> Columns:
    """Return each linked vector's link count (including duplicates) and smallest connected id within the tile."""
    tile = tile.sort_by("vec_id")
    vectors = _rescale_vectors(tile["embedding"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    norms = np.linalg.norm(vectors, axis=1)
    ids = tile["vec_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for pairs in _iter_candidate_pairs(tile, threshold):
        for left, right in np.array_split(
            np.stack(pairs), len(pairs[0]) * vectors.shape[1] // _CELLS_PER_CHUNK + 1, 1
        ):
            is_match = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                / (norms[left] * norms[right])
                >= threshold
            )
            np.add.at(degrees, left[is_match], copies[right[is_match]])
            np.add.at(degrees, right[is_match], copies[left[is_match]])
            merge_roots(roots, left[is_match], right[is_match])
    return {
        "representative": ids[degrees > 0],
        "links": degrees[degrees > 0],
        "root": ids[roots[degrees > 0]],
    }


def _assign_tiles(distinct_df: DataFrame, block_size: int) -> DataFrame:
    """Assign each vector to a block and replicate it to every tile that includes that block.

    Blocks hold about ``block_size`` vectors until a label has a tile for every task. Beyond that they grow
    up to the memory limit, since each vector is shuffled once per block.
    """
    count = col("count")
    target_blocks = math.isqrt(2 * bucket_count(distinct_df)) + 1
    min_blocks = greatest(
        count / _MOST_VECTORS, count * col("dimension") / _MOST_COMPONENTS
    )
    n_blocks = ceil(greatest(least(count / block_size, lit(target_blocks)), min_blocks))
    block_counts_df = (
        distinct_df.groupBy(*_GROUP_KEY)
        .count()
        .filter(count > 1)
        .select(*_GROUP_KEY, n_blocks.alias("blocks"))
    )
    return (
        build_lookup(block_counts_df, *_GROUP_KEY)
        .join(distinct_df, "inner")
        .withColumn("block", pmod(xxhash64("vec_id"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "row_block": least("block", "other"),
                "column_block": greatest("block", "other"),
            }
        )
        .select(*_TILE_KEY, "block", "vec_id", "copies", "codes", "scale", "error")
    )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame, threshold: float, block_size: int = 1024
) -> DataFrame:
    """Link vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected component)
    and ``kept`` (true for that id). Identical vectors are linked, and are deduplicated before the search.

    A vector has no links if its label is null, or if it is null, empty, zero or has a null or non-finite
    element. Vectors of different dimensions are never linked. Ids are deduplicated by ``corpus.one_per_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    if not -1 <= threshold <= 1 or block_size < 1:
        raise ValueError(
            "The threshold must be a cosine, and a block must hold a vector"
        )
    columns = col("vec_id").cast("long"), col("label").cast("string"), "embedding"
    vectors_df = one_per_id(
        embeddings_df.select(*columns), "vec_id", "label", "embedding"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = vectors_df.filter(
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    quantised_df = materialize(
        map_batches(valid_df, quantise, _QUANTISED_SCHEMA, "vec_id", "label")
    )
    members_df = with_representatives(quantised_df, "vec_id", ["label", "digest"])

    tiles_df = _assign_tiles(members_df.filter("vec_id = representative"), block_size)
    candidates_df = map_groups(
        tiles_df,
        _TILE_KEY,
        partial(_find_candidates, threshold),
        tiles_df.schema.toNullable().toDDL(),
    )
    candidate_vectors_df = candidates_df.join(valid_df.drop("label"), "vec_id")
    links_df = materialize(
        map_groups(
            candidate_vectors_df,
            _TILE_KEY,
            partial(_verify_candidates, threshold),
            _LINKS_SCHEMA,
        )
    )

    degree_lookup = build_lookup(
        links_df.groupBy("representative").agg(F.sum("links").alias("links")),
        "representative",
    )
    components = connected_components(links_df.select("representative", "root"))
    link_counts_df = degree_lookup.join(
        members_df.select("vec_id", "representative", "copies")
    ).fillna(0, ["links"])
    result_df = vectors_df.select("vec_id").join(
        with_components(link_counts_df, "representative", components), "vec_id", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return result_df.select(
        "vec_id",
        coalesce(col("links") + col("copies") - 1, lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )
