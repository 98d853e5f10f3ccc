"""Pack tokenised documents into training sequences with bounded-space best-fit bin packing (Csirik and Johnson, 2001).

Documents are split only if they exceed the sequence length, and each chunk goes into the open sequence with the
tightest fit. The number of open sequences is capped, so a task's memory use is bounded regardless of the chunk count.
"""

import json
import math
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from rillgauge.llm.frames import broadcast_model, sanitise_text
from rillgauge.llm.words import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_sums,
    slice_bounds,
    iter_text_slices,
)
from rillgauge.runtime.scratch import materialise_with_counts

_SLICE_BYTES = 2 << 20
_MAX_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_CALL = 256
# UTF-8 leading bytes of all whitespace characters.
_WHITESPACE_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_CLOSING_PUNCTUATION = ".,;:!?)"


def tokenise_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id`` and split the result into chunks of at most ``capacity`` ids.

    Only a document's first chunk can be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (0-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32). A null or empty text gives
    one chunk containing only ``end_id``. Each row is a separate document, even if its id is null or duplicated. The
    tokenizer's JSON file is read on the driver and broadcast, so executors do not need a copy.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    tokenizer_broadcast = broadcast_model(
        docs.sparkSession,
        _CachedTokenizer(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_broadcast.value.encoder
        for batch in batches:
            for bounds in slice_bounds(
                pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
            ):
                batch_slice = batch.slice(*bounds)
                ids, offsets = encoder.encode(batch_slice["text"])
                yield _pieces(
                    batch_slice["doc_id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(col("doc_id").cast("bigint"), sanitise_text().alias("text"))
    return texts.mapInArrow(
        chunk_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    pieces: DataFrame,
    capacity: int = 1024,
    open_bins: int = 32_768,
    shard_pieces: int = 131_072,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, filling sequences contiguously from 0.

    Rows are distributed evenly, regardless of content, into independently packed shards of about ``shard_pieces`` rows.
    Each shard is processed in runs of about ``open_bins`` rows sorted by descending length, because best fit wastes the
    least space when short chunks come last. Row ids are materialised first so that task retries are deterministic.

    Other columns pass through unchanged. Both new columns are null for rows whose length is null, negative or greater
    than ``capacity``. Empty input returns an empty result.
    """
    if min(capacity, open_bins, shard_pieces) < 1:
        raise ValueError("capacity, open_bins and shard_pieces must be at least 1.")
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"),
        coalesce(col("length").cast("bigint"), lit(-1)).alias("size"),
        monotonically_increasing_id().alias("number"),
    )
    materialised, n_rows = materialise_with_counts(with_row_ids)
    n_shards = max(1, math.ceil(n_rows / shard_pieces))
    n_runs = n_shards * max(1, math.ceil(n_rows / n_shards / open_bins))
    run_id = pmod(xxhash64("number"), lit(n_runs))
    sharded = (
        materialised.withColumn("shard", (run_id % n_shards).cast("int"))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(run_id, desc("size"), "number")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in batches:
            sizes = batch["size"].to_numpy()
            is_invalid = (sizes < 0) | (sizes > capacity)
            placements = np.zeros((len(sizes), 2), np.int64)
            placements[~is_invalid] = np.reshape(
                [bins.place(size) for size in sizes[~is_invalid].tolist()], (-1, 2)
            )
            sequence_ids = pa.array(
                placements[:, 0] * n_shards + batch["shard"].to_numpy(), mask=is_invalid
            )
            offsets = pa.array(placements[:, 1], mask=is_invalid)
            yield pa.record_batch(
                [batch["row"], sequence_ids, offsets], ["row", "sequence_id", "offset"]
            )

    output_schema = (
        materialised.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return sharded.mapInArrow(pack_partition, output_schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, concatenated ``ids`` and chunk start ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "ids")))
    return (
        packed_chunks.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.offset").alias("offsets"),
        )
    )


class OpenBins:
    """Up to ``limit`` open bins, indexed by free space. Bit ``n`` of a bitset is set if a bin has ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open = self.opened = 0
        self._by_space: dict[int, list[int]] = {}
        self._spaces = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the fullest bin that can hold it, and return the bin id and the item's offset.

        If no bin has room, open a new one, closing the fullest bin if the limit would be exceeded.
        """
        if fit_mask := self._spaces >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self.capacity, self.opened
            self.opened += 1
        if free_space > size:
            if self.open == self.limit:
                self._take(_lowest_set_bit(self._spaces))
            self._by_space.setdefault(free_space - size, []).append(bin_id)
            self._spaces |= 1 << (free_space - size)
            self.open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_ids = self._by_space[free_space]
        if len(bin_ids) == 1:
            self._spaces ^= 1 << free_space
        self.open -= 1
        return bin_ids.pop()


@dataclass
class _CachedTokenizer:
    """A tokenizer's JSON definition. Each worker builds the encoder once, so its word cache is reused across tasks."""

    definition: str

    @cached_property
    def encoder(self) -> "_Encoder":
        return _Encoder(self.definition)


class _Encoder:
    """Wraps a tokenizer and caches the token ids of each distinct word when doing so cannot change the output.

    Caching is safe for plain byte-level BPE, whose pre-tokenizer always splits before a space that precedes a word, on
    both sides of a newline that precedes a word, and between a letter and a punctuation mark.
    """

    def __init__(self, definition: str):
        # Each task has one core, and every extra thread would allocate its own caches and memory arena.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._splits_at_spaces = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and config["normalizer"] is None
            and not any(
                config["model"].get(key)
                for key in ("continuing_subword_prefix", "end_of_word_suffix")
            )
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or {" ", "\n"} & set(token["content"])
                for token in added_tokens
            )
        )
        unsafe_start_bytes = [
            *_WHITESPACE_BYTES,
            *(token["content"].encode()[0] for token in added_tokens),
        ]
        self._starts_word = ~np.isin(np.arange(256), unsafe_start_bytes)
        punctuation = set(_CLOSING_PUNCTUATION).difference(
            *(token["content"] for token in added_tokens)
        )
        self._closes_word = np.isin(np.arange(256), list(map(ord, punctuation)))
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        byte_lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self._token_bytes = np.bincount(
            list(byte_lengths), list(byte_lengths.values())
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with each text's offset into it."""
        if not self._splits_at_spaces:
            return self._tokenise(texts)
        data, offsets = get_bytes_and_offsets(texts)
        boundaries = self._word_edges(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids_per_word = self._word_ids(words.dictionary).take(words.indices)
        lengths = segment_sums(
            np.diff(ids_per_word.offsets), np.searchsorted(boundaries, offsets)
        )
        return ids_per_word.flatten().to_numpy(), lengths_to_offsets(lengths)

    def _word_edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and of positions where the tokenizer is guaranteed to split."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        positions = np.flatnonzero(data[:-1] < ord("A"))
        byte_values = data[positions]
        precedes_word = (
            self._starts_word[data[positions + 1]] & ~is_boundary[positions + 1]
        )
        spaces, newlines = (
            positions[precedes_word & (byte_values == ord(char))] for char in " \n"
        )
        punctuation = positions[self._closes_word[byte_values]]
        is_boundary[spaces] = is_boundary[newlines] = is_boundary[newlines + 1] = (
            is_boundary[punctuation[self._is_letter[data[punctuation - 1]]]]
        ) = True
        return np.flatnonzero(is_boundary)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        if (
            len(self._words) > _MAX_REMEMBERED_WORDS
            or self._words.nbytes > 16 * _MAX_REMEMBERED_WORDS
        ):
            self._forget()
        # Look up the cached words in the incoming ones so that the hash table is built on the smaller side.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenise_words(uncached_words)])
        return self._ids.take(cache_indices)

    def _tokenise_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenise words in batches by concatenating at guaranteed split points, then regroup ids by byte length."""
        data, offsets = get_bytes_and_offsets(words)
        first_bytes, second_bytes = (
            data.take(offsets[:-1] + i, mode="clip") for i in (0, 1)
        )
        can_concat = (
            (first_bytes == ord(" "))
            & self._starts_word[second_bytes]
            & (np.diff(offsets) > 1)
        )
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._tokenise(
            to_binary_array(data, offsets[np.append(~can_concat, True)]).cast(
                pa.string()
            )
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _tokenise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            encoding.ids
            for text_slice in iter_text_slices(texts, 1 << 16)
            for encoding in self._tokenizer.encode_batch_fast(
                text_slice.to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), "<u4"
        ), lengths_to_offsets(np.array([len(ids) for ids in ids_per_text]))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-lengths // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
    )
    end = (
        lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    chunk_bytes = to_binary_array(ids, ids.itemsize * lengths_to_offsets(end - start))
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        start,
        end - start,
        chunk_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
