"""Build word shingle sets, order shingles globally by ascending frequency and split each set into segments.

A shingle is a 57-bit hash. Its rank is that hash with the shingle's frequency class in the high bits,
so ranks can be compared without a global lookup table. The rank space is partitioned into fragments by
its leading bits. For two documents of 10,000 words each, the probability of a hash collision between
their shingles is below one in a billion.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from cartilha.llm import batches
from cartilha.llm.batches import (
    Columns,
    to_list_array,
    pack_by_bucket,
    unpack_int64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from cartilha.llm.corpus import bucket_count
from cartilha.llm.words import split_words

_HASH_BITS = 57
# Each frequency class is split into two fragments.
FRAGMENT_SHIFT = _HASH_BITS - 1
PARITY_COLUMNS = ("parity_0", "parity_1", "parity_2", "parity_3")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSTINGS_PER_TASK = 1_000_000
_MAX_HOT_SHINGLES = 4_000_000
_LEAST_HOT_HOLDERS = 1_000

_PROFILE_SCHEMA = (
    "n_shingles long, digest binary, repeated array<long>, holders array<long>"
)
_POSTINGS_SCHEMA = "bucket long, ranks binary, docs binary"
_SEGMENTED_SCHEMA = (
    "doc_id long, size long, lone long, segments array<array<long>>, "
    + ", ".join(f"{name} long" for name in PARITY_COLUMNS)
)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct shingles and per-text offsets. A non-empty text under ``width`` words has one shingle."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero-pad each text so that a short text still fills one shingle.
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = word_hashes[words.codes]
    window_hashes = np.zeros(starts[-1], np.uint64)
    for i in range(width):
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes += padded[i : i + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = (
        window_hashes[concat_ranges(starts[:-1], counts)] >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(shingles, batches.lengths_to_parent_indices(counts))[
        :-1
    ]
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _encode_ranks(shingles: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    """Encode ranks for shingles with a document frequency of at least 2. Every rank exceeds any raw hash."""
    return shingles | np.log2(doc_freqs).astype(np.int64) << _HASH_BITS


def _profile_batch(width: int, batch: pa.RecordBatch) -> Columns:
    shingles, offsets = compute_shingle_sets(batch["text"], width)
    sizes = np.diff(offsets)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    distinct_shingles, doc_freqs = batches.count_values(
        shingles[np.repeat(~pd.Index(digests).duplicated(), sizes)]
    )
    first_row_offsets = np.minimum(np.arange(len(batch) + 1), 1) * np.count_nonzero(
        doc_freqs > 1
    )
    return {
        "n_shingles": sizes,
        "digest": digests,
        "repeated": to_list_array(distinct_shingles[doc_freqs > 1], first_row_offsets),
        "holders": to_list_array(doc_freqs[doc_freqs > 1], first_row_offsets),
    }


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """Compute each document's shingle set size and digest. Each batch's first row also holds its repeated shingle counts."""
    return batches.map_batches(
        docs, partial(_profile_batch, width), _PROFILE_SCHEMA, "doc_id"
    )


def _find_hot_shingle_ranks(profiles: DataFrame, n_postings: int) -> np.ndarray:
    """Return the ranks of hot shingles. Each must account for a minimum share of postings, which bounds their number."""
    shingle_counts = (
        profiles.select(inline(arrays_zip("repeated", "holders")))
        .groupBy("repeated")
        .sum("holders")
    )
    min_doc_freq = max(_LEAST_HOT_HOLDERS, n_postings / _MAX_HOT_SHINGLES)
    hot = (
        shingle_counts.toDF("shingle", "holders")
        .where(col("holders") >= min_doc_freq)
        .toArrow()
    )
    return _encode_ranks(hot["shingle"].to_numpy(), hot["holders"].to_numpy())


def _bucket_postings(
    width: int, hot: Broadcast, n_buckets: int, batch: pa.RecordBatch
) -> Columns:
    """Bucket postings by shingle for counting. Hot shingles are already ranked, so salt them by document to avoid skew."""
    ranks, offsets = compute_shingle_sets(batch["text"], width)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    buckets = ranks % n_buckets
    lookup_indices = pd.Index(hot.value & (1 << _HASH_BITS) - 1).get_indexer(ranks)
    hot_indices = np.flatnonzero(lookup_indices >= 0)
    ranks[hot_indices] = hot.value[lookup_indices[hot_indices]]
    buckets[hot_indices] = pd.util.hash_array(doc_ids[hot_indices]) % n_buckets
    return pack_by_bucket(buckets, ranks=ranks, docs=doc_ids)


def _rank_postings(n_buckets: int, dealt: pa.Table) -> Columns:
    """Rank shingles by document frequency and re-bucket the postings of shared shingles by document."""
    ranks = unpack_int64(dealt["ranks"])
    doc_ids = unpack_int64(dealt["docs"])
    codes = pd.factorize(ranks)[0]
    doc_freqs = np.bincount(codes)[codes]
    is_hot = ranks >> _HASH_BITS > 0
    shared_indices = np.flatnonzero(is_hot | (doc_freqs > 1))
    ranks = np.where(
        is_hot[shared_indices],
        ranks[shared_indices],
        _encode_ranks(ranks[shared_indices], doc_freqs[shared_indices]),
    )
    return _bucket_by_document(n_buckets, doc_ids[shared_indices], ranks=ranks)


def _bucket_by_document(
    n_buckets: int, doc_ids: np.ndarray, **columns: np.ndarray
) -> Columns:
    return pack_by_bucket(
        (pd.util.hash_array(doc_ids) % n_buckets).astype(np.int64),
        docs=doc_ids,
        **columns,
    )


def _bucket_set_sizes(n_buckets: int, batch: pa.RecordBatch) -> Columns:
    return _bucket_by_document(
        n_buckets, batch["doc_id"].to_numpy(), sizes=batch["n_shingles"].to_numpy()
    )


def _segment_ranks(
    threshold: Fraction, _: int, dealt: pa.Table, sized: pa.Table
) -> Columns:
    """Sort the ranks of each document's shared shingles and split them at fragment boundaries."""
    doc_ids = unpack_int64(sized["docs"])
    sizes = unpack_int64(sized["sizes"])
    ranks = unpack_int64(dealt["ranks"])
    doc_indices = pd.Index(doc_ids).get_indexer(unpack_int64(dealt["docs"]))
    n_shared = np.bincount(doc_indices, minlength=len(doc_ids))
    # Prune documents whose fraction of shared shingles is below the threshold: they cannot match any other document.
    is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
    ranks = ranks[is_candidate[doc_indices]]
    doc_indices = (np.cumsum(is_candidate) - 1)[doc_indices[is_candidate[doc_indices]]]
    order = np.lexsort((ranks, doc_indices))
    ranks = ranks[order]
    doc_indices = doc_indices[order]
    segment_offsets = run_offsets(doc_indices, ranks >> FRAGMENT_SHIFT)
    parity = np.zeros((len(PARITY_COLUMNS), np.count_nonzero(is_candidate)), np.int64)
    np.bitwise_xor.at(
        parity, ((ranks >> 6) % len(PARITY_COLUMNS), doc_indices), 1 << (ranks & 63)
    )
    return {
        "doc_id": doc_ids[is_candidate],
        "size": sizes[is_candidate],
        "lone": (sizes - n_shared)[is_candidate],
        "segments": to_list_array(
            to_list_array(ranks, segment_offsets),
            run_offsets(doc_indices[segment_offsets[:-1]]),
        ),
        **dict(zip(PARITY_COLUMNS, parity, strict=True)),
    }


def build_segmented_sets(
    docs: DataFrame,
    sizes: DataFrame,
    profiles: DataFrame,
    n_postings: int,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return one row per candidate document with its set ``size`` and ordered ``segments``, one per fragment.

    ``sizes`` holds ``n_shingles`` for the non-empty ``docs``, and ``n_postings`` is the sum of ``n_shingles``
    over ``profiles``. Shingles unique to a document form the first fragment. They cannot contribute to an
    overlap, so only their count is stored, as ``lone``. The parity columns form a 256-bit bitmap with one
    bit per hash bucket, set when the document has an odd number of shared shingles in that bucket.
    """
    n_buckets = bucket_count(docs, n_postings, _POSTINGS_PER_TASK)
    hot = docs.sparkSession.sparkContext.broadcast(
        _find_hot_shingle_ranks(profiles, n_postings)
    )
    postings = batches.map_batches(
        docs, partial(_bucket_postings, width, hot, n_buckets), _POSTINGS_SCHEMA
    )
    ranked_postings = batches.map_groups(
        postings, ["bucket"], partial(_rank_postings, n_buckets), _POSTINGS_SCHEMA
    )
    bucketed_sizes = batches.map_batches(
        sizes,
        partial(_bucket_set_sizes, n_buckets),
        "bucket long, docs binary, sizes binary",
    )
    return batches.map_buckets(
        ranked_postings,
        bucketed_sizes,
        partial(_segment_ranks, threshold),
        _SEGMENTED_SCHEMA,
    )
