"""Compute word shingle sets and count the shingles each set shares with any other set."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from chicane.llm.batches import (
    LARGE_BATCH,
    append_columns,
    to_list_array,
    batch_by_bytes,
    lengths_to_offsets,
    text_or_empty,
)
from chicane.llm.words import split_words

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLES_PER_TASK = 2_000_000


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles.

    ASCII letters are lowercased first. A text with fewer words yields one shingle of all its words.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
    )
    # Zero-pad after each text so that short texts still fill a window.
    padded = np.zeros(len(words.ids) + (shingle_size - 1) * len(texts), np.uint64)
    padded[np.arange(len(words.ids)) + (shingle_size - 1) * words.text] = word_hashes[
        words.ids
    ]
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        window_hashes ^= padded[shift : shift + len(window_hashes)]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    n_words = np.bincount(words.text, minlength=len(texts))
    starts = lengths_to_offsets(n_words + shingle_size - 1)[:-1]
    stops = starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
    sorted_hashes = (
        np.sort(window_hashes[start:stop].view(np.int64))
        for start, stop in zip(starts, stops)
    )
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _hash_shingle_set(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles) - 2**63


def with_shingles(
    docs: DataFrame, shingle_size: int, members: bool = True
) -> DataFrame:
    """Add the shingle set's ``size``, 128-bit ``digest`` and 64-bit hash ``tag``.

    If ``members`` is true, also add the ``shingles`` array.
    """

    def compute_columns(texts: pa.Array) -> list:
        sets = compute_shingle_sets(texts, shingle_size)
        sizes = list(map(len, sets))
        columns = [
            sizes,
            list(map(xxhash.xxh3_128_digest, sets)),
            list(map(_hash_shingle_set, sets)),
        ]
        return (
            [*columns, to_list_array(np.concatenate(sets), sizes)]
            if members
            else columns
        )

    schema = "size long, digest binary, tag long" + (
        ", shingles array<long>" if members else ""
    )
    return append_columns(
        docs, text_or_empty("text"), schema, partial(map, compute_columns)
    )


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values collected into a list."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets, lengths = np.unique(buckets, return_counts=True)
    list_columns = {
        name: to_list_array(values[order], lengths) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets, **list_columns})


def _bucket_shingles(
    texts: pa.Array, shingle_size: int, n_buckets: int
) -> pa.RecordBatch:
    """Hash-partition a batch's shingles into buckets, each paired with the tag of its set.

    Identical sets are deduplicated, and each shingle goes to its hash bucket once per batch. If
    several sets in the batch contain it, all those occurrences also go to a salted bucket, so they
    count as shared without frequent shingles causing skew.
    """
    sets_by_tag = {
        _hash_shingle_set(shingles): shingles
        for shingles in compute_shingle_sets(texts, shingle_size)
    }
    shingles = np.concatenate(list(sets_by_tag.values()))
    tags = np.repeat(
        np.array(list(sets_by_tag), np.int64), list(map(len, sets_by_tag.values()))
    )
    order = np.argsort(shingles)
    is_duplicate = np.diff(shingles[order]) == 0
    first = np.ones(len(shingles), bool)
    shared = np.zeros(len(shingles), bool)
    first[order[1:][is_duplicate]] = False
    shared[order[1:][is_duplicate]] = shared[order[:-1][is_duplicate]] = True
    first = np.flatnonzero(first)
    shared = np.flatnonzero(shared)
    hash_buckets = (shingles[first] >> 32) % n_buckets
    salted_bucket = sum(sets_by_tag) % n_buckets
    buckets = np.append(hash_buckets, np.full(len(shared), salted_bucket))
    indices = np.append(first, shared)
    return _pack_buckets(
        buckets, shingles=shingles[indices].astype(np.int32), tags=tags[indices]
    )


def _count_shared(bucket: pa.Table, n_buckets: int) -> pa.Table:
    """Count each set's shared shingles within a bucket, then re-bucket the counts by tag."""
    tags = pc.list_flatten(bucket["tags"]).combine_chunks().dictionary_encode()
    pairs = pc.list_flatten(bucket["shingles"]).to_numpy().astype(np.int64) << 32
    pairs |= tags.indices.to_numpy()
    pairs.sort()
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    same_shingle = np.diff(pairs >> 32) == 0
    counts = np.bincount(
        pairs[np.append(same_shingle, False) | np.append(False, same_shingle)]
        & 0xFFFFFFFF
    )
    tag_indices = np.flatnonzero(counts)
    tags = tags.dictionary.to_numpy()[tag_indices]
    return pa.table(
        _pack_buckets(
            tags % n_buckets, tags=tags, counts=counts[tag_indices].astype(np.int32)
        )
    )


def _sum_shared_counts(bucket: pa.Table) -> pa.Table:
    counts = pa.table(
        {name: pc.list_flatten(bucket[name]) for name in ("tags", "counts")}
    )
    totals = counts.group_by("tags", use_threads=False).aggregate([("counts", "sum")])
    return pa.table({"tag": totals["tags"], "shared": totals["counts_sum"]})


def count_shared_shingles(
    docs: DataFrame, shingle_size: int, n_shingles: int
) -> DataFrame:
    """Return, per set ``tag``, an upper bound on the number of shingles ``shared`` with other sets.

    This is the only step that shuffles all ``n_shingles`` in the corpus, so they are packed into
    arrays and truncated to 32 bits within their bucket. Truncation and salting can only overcount.
    """
    n_buckets = max(1, math.ceil(n_shingles / SHINGLES_PER_TASK))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in batch_by_bytes((batch["text"] for batch in batches), LARGE_BATCH):
            yield _bucket_shingles(texts, shingle_size, n_buckets)

    def count_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        return _count_shared(bucket, n_buckets)

    # Sort so that a retried task gets the same batches, and therefore the same salts.
    return (
        docs.select(text_or_empty("text").alias("text"))
        .sortWithinPartitions(xxhash64("text"))
        .mapInArrow(
            assign_buckets, "bucket long, shingles array<int>, tags array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(
            count_shared_in_bucket, "bucket long, tags array<long>, counts array<int>"
        )
        .groupBy("bucket")
        .applyInArrow(_sum_shared_counts, "tag long, shared long")
    )
