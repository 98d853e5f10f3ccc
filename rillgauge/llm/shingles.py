"""Word shingle sets as sorted 64-bit hashes, and counts of the shingles exclusive to each set."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from rillgauge.llm.words import (
    Words,
    to_binary_array,
    to_list_array,
    map_text_slices,
    hash_strings,
    lengths_to_offsets,
    get_bytes_and_offsets,
    splitmix64,
    iter_text_slices,
)

_BUCKET_SHINGLES = 2_000_000
_MULTIPLE_OWNERS = 0
_PACKED_BUCKET_SCHEMA = "bucket int, keys binary, values binary"


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    codes, distinct_words = words.coded
    # Zero-pad each text so that a short text's single shingle does not include words from the next text.
    hashes = np.insert(
        hash_strings(distinct_words)[codes], np.repeat(words.offsets[1:], width), 0
    )
    shingles = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        shingles = splitmix64(shingles[: len(hashes) - offset] + hashes[offset:])
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_arrays = (
        np.sort(shingles[start:stop].view(np.int64))
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [np.append(arr[:1], arr[1:][arr[1:] != arr[:-1]]) for arr in sorted_arrays]


def shingle_array(text: Column, width: int) -> Column:
    """Return each text's shingle set as an array column."""

    def shingle_slice(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, width)
        return to_list_array(
            np.concatenate(sets), lengths_to_offsets([len(members) for members in sets])
        )

    @arrow_udf("array<bigint>")
    def shingles(texts: pa.Array) -> pa.Array:
        return map_text_slices(shingle_slice, texts)

    return shingles(text)


def shingle_set_summary(text: Column, width: int) -> Column:
    """Return a struct of the shingle set's ``size`` and the two halves of its 128-bit digest, ``key`` and ``check``."""

    def summarise_slice(texts: pa.Array) -> pa.Array:
        sets = compute_shingle_sets(texts, width)
        return pa.StructArray.from_arrays(
            [*_digest_sets(sets), [len(s) for s in sets]], ["key", "check", "size"]
        )

    @arrow_udf("key bigint, check bigint, size bigint")
    def summary(texts: pa.Array) -> pa.Array:
        return map_text_slices(summarise_slice, texts)

    return summary(text)


def count_exclusive_shingles(
    texts_df: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """For each set ``key``, compute ``own``, a lower bound on the number of its shingles that occur in no other set.

    Shingles are hash-partitioned into buckets of bounded size and packed as 32-bit fingerprints. They are deduplicated
    within each slice of texts, so a frequent shingle cannot skew its bucket. Collisions can only lower the bound.
    """
    num_buckets = max(1, math.ceil(total_shingles / _BUCKET_SHINGLES))

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_slice in (
            text_slice
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            sets = compute_shingle_sets(text_slice, width)
            sets_by_key = dict(zip(_digest_sets(sets)[0].tolist(), sets))
            owner_keys = np.repeat(
                list(sets_by_key), [len(members) for members in sets_by_key.values()]
            )
            codes, shingles = pd.factorize(np.concatenate(list(sets_by_key.values())))
            exclusive_owner_keys = np.full(len(shingles), _MULTIPLE_OWNERS)
            is_unique = np.bincount(codes)[codes] == 1
            exclusive_owner_keys[codes[is_unique]] = owner_keys[is_unique]
            yield _pack_buckets(
                shingles >> 32,
                num_buckets,
                exclusive_owner_keys,
                shingles.astype(np.uint32),
            )

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        owner_keys, fingerprints = _unpack_buckets(bucket)
        is_exclusive = ~pd.Series(fingerprints).duplicated(keep=False).to_numpy() & (
            owner_keys != _MULTIPLE_OWNERS
        )
        codes, keys = pd.factorize(owner_keys[is_exclusive])
        return pa.table(
            _pack_buckets(keys, num_buckets, keys, np.bincount(codes).astype(np.uint32))
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        owner_keys, counts = _unpack_buckets(bucket)
        codes, keys = pd.factorize(owner_keys)
        return pa.table(
            {"key": keys, "own": np.bincount(codes, counts).astype(np.int64)}
        )

    bucketed_df = texts_df.select("text").mapInArrow(
        bucket_shingles, _PACKED_BUCKET_SCHEMA
    )
    partial_counts_df = (
        bucketed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(count_exclusive, _PACKED_BUCKET_SCHEMA)
    )
    return partial_counts_df.groupBy("bucket").applyInArrow(
        sum_counts, "key bigint, own bigint"
    )


def _pack_buckets(
    hashes: np.ndarray, num_buckets: int, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Partition keys and 32-bit values by ``hashes`` and pack them into one row per non-empty bucket."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    distinct_ids, starts = np.unique(bucket_ids[order], return_index=True)
    offsets = np.append(starts, len(order))
    packed = to_binary_array(keys[order], 8 * offsets), to_binary_array(
        values[order], 4 * offsets
    )
    return pa.record_batch(
        [distinct_ids.astype(np.int32), *packed], ["bucket", "keys", "values"]
    )


def _unpack_buckets(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, values = (
        get_bytes_and_offsets(packed[name].combine_chunks())[0]
        for name in ("keys", "values")
    )
    return keys.view(np.int64), values.view(np.uint32)


def _digest_sets(sets: list[np.ndarray]) -> np.ndarray:
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )
