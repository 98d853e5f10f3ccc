"""SentencePiece BPE encoding with seeded merge dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

A priority queue holds every merge of two adjacent symbols that the vocabulary allows, ordered by highest score and then
leftmost position. A hash of the seed, document key, merge position and piece id decides whether a merge is dropped.
There is no random state, so a retried task produces the same ids and a different seed produces different ones.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from rillgauge.llm.frames import broadcast_model, sanitise_text
from rillgauge.llm.words import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_sums,
    splitmix64,
    slice_bounds,
)

_SPACE_MARKER = "▁"
_SLICE_CHARACTERS = 1 << 19

# Segments up to these lengths are merged in vectorised batches; longer ones are merged individually with a heap.
_TABLE_WIDTHS = (4, 8, 16, 64)

_NO_PIECE, _ABSORBED = -1, -2
_MAX_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceVocabulary:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no text normalisation."""

    spellings: pa.BinaryArray
    byte_ids: np.ndarray
    character_ids: np.ndarray
    neighbours: pd.Index
    merge_keys: pd.Index
    merge_results: np.ndarray
    ranks: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, model_path: str) -> "PieceVocabulary":
        """Load a ``.model`` file on the driver. Executors do not need a copy of the file."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        probe = "  Aﬁ\n\tb "
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if model.unk_id() in byte_ids or model.decode(model.encode(probe)) != probe:
            raise ValueError(
                f"{model_path} cannot be lossless: it lacks byte fallback or normalises text."
            )

        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            n
            for n in range(len(model))
            if not any(check(n) for check in reserved_checks)
        )
        ids = {model.id_to_piece(n).replace(_SPACE_MARKER, " "): n for n in regular_ids}
        ranks = np.unique(
            [-model.get_score(n) for n in range(len(model))], return_inverse=True
        )[1]
        piece_bytes = {n: piece.encode() for piece, n in ids.items()} | {
            n: bytes([b]) for b, n in enumerate(byte_ids)
        }
        code_point_to_id = {
            ord(piece): n for piece, n in ids.items() if len(piece) == 1
        }
        character_ids = np.full(max(code_point_to_id) + 2, _NO_PIECE, np.int32)
        character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        merges, adjacent_pairs = {}, set()
        for piece, n in ids.items():
            for split in range(1, len(piece)):
                if {
                    piece[:split],
                    piece[split:],
                    piece[split - 1],
                    piece[split],
                } <= ids.keys():
                    merges[_pack_pair(ids[piece[:split]], ids[piece[split:]])] = n
                    adjacent_pairs.add(
                        _pack_pair(ids[piece[split - 1]], ids[piece[split]])
                    )
        return cls(
            pa.array([piece_bytes.get(n, b"") for n in range(len(model))]),
            byte_ids,
            character_ids,
            pd.Index(list(adjacent_pairs)),
            pd.Index(list(merges)),
            np.array([*merges.values(), _NO_PIECE]),
            np.array([*ranks, _MAX_RANK], np.int32),
            model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER),
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or ``_NO_PIECE`` (ranked last) if it has no merge."""
        return self.merge_results[self.merge_keys.get_indexer(_pack_pair(left, right))]


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Tokenise the full ``text`` into ``ids``, dropping each merge with probability ``dropout``. Does not shuffle.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes so that it does
    not decode to a space. Null or empty text produces no ids. Rows with the same text and ``key``, which may be null,
    get the same ids. Empty input produces an empty result.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1.")
    vocab_bc = broadcast_model(docs.sparkSession, vocabulary)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        slices = slice_bounds(pc.binary_length(texts).to_numpy(), _SLICE_CHARACTERS)
        return pa.concat_arrays(
            [
                _encode_batch(vocab_bc.value, texts.slice(*s), keys.slice(*s), dropout)
                for s in slices
            ]
        )

    # The UDF is deterministic. Marking it nondeterministic only stops Spark re-evaluating it for each downstream use.
    return docs.withColumn(
        "ids", encode.asNondeterministic()(sanitise_text(), xxhash64(lit(seed), key))
    )


def decode_pieces(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode the ``ids`` array into a ``decoded`` text column.

    Null arrays, null ids, control ids and out-of-vocabulary ids decode to empty strings. Invalid UTF-8 becomes U+FFFD.
    """
    piece_bytes = vocabulary.spellings
    adds_space = vocabulary.adds_space

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = piece_bytes.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(piece_bytes)))
        )
        data, starts = get_bytes_and_offsets(pieces.fill_null(b""))
        texts = to_binary_array(
            data,
            starts[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        if adds_space:
            return pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return texts

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        slices = slice_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _SLICE_CHARACTERS
        )
        return pa.concat_arrays([decode_slice(id_lists.slice(*s)) for s in slices])

    return df.withColumn("decoded", make_valid_utf8(decode("ids").cast("string")))


@dataclass
class _SymbolBuffer:
    """Merge state of concatenated texts. A symbol's first position holds its id and the rest hold ``_ABSORBED``."""

    ids: np.ndarray
    place_keys: np.ndarray
    dropout: float

    def skips(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of the dropped merges, given each merge's position and resulting piece."""
        hashes = (
            splitmix64(self.place_keys[positions] + (pieces.astype(np.uint64) << 32))
            >> 32
        )
        return hashes < round(self.dropout * (1 << 32))


def _pack_pair(high, low):
    return (high << 32) + low


def _encode_batch(
    vocabulary: PieceVocabulary, texts: pa.Array, keys: pa.Array, dropout: float
) -> pa.ListArray:
    strings = [
        " " + text if text and vocabulary.adds_space else text
        for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets(np.array([len(text) for text in strings]))
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    position_keys = np.repeat(
        keys.to_numpy() - offsets[:-1], np.diff(offsets)
    ) + np.arange(len(code_points))
    ids = vocabulary.character_ids.take(code_points, mode="clip").astype(np.int64)
    symbols = _SymbolBuffer(ids, position_keys.view(np.uint64), dropout)

    for starts, lengths in _split_segments(vocabulary, ids, offsets):
        if lengths.max() <= _TABLE_WIDTHS[-1]:
            _merge_vectorised(vocabulary, symbols, starts, lengths)
        else:
            for start, length in zip(starts.tolist(), lengths.tolist()):
                _merge_with_heap(vocabulary, symbols, start, length)

    positions = np.flatnonzero(ids != _ABSORBED)
    is_unknown = ids[positions] == _NO_PIECE
    fallback_code_points = code_points[positions[is_unknown]]
    piece_counts = np.ones(len(positions), np.int64)
    piece_counts[is_unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], fallback_code_points, "right"
    )
    pieces = np.repeat(ids[positions], piece_counts).astype(np.int32)
    fallback_bytes = np.frombuffer(
        fallback_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    pieces[pieces == _NO_PIECE] = vocabulary.byte_ids[fallback_bytes]
    return to_list_array(
        pieces,
        lengths_to_offsets(
            segment_sums(piece_counts, np.searchsorted(positions, offsets))
        ),
    )


def _split_segments(
    vocabulary: PieceVocabulary, ids: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starts and lengths of segments that can be merged independently, bucketed by length.

    Text is split between any two characters that are not adjacent in any piece. In most models this includes every
    word boundary.
    """
    is_boundary = np.ones(len(ids) + 1, bool)
    is_boundary[1:-1] = (
        vocabulary.neighbours.get_indexer(_pack_pair(ids[:-1], ids[1:])) < 0
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    for lower, upper in zip((1, *_TABLE_WIDTHS), (*_TABLE_WIDTHS, np.inf)):
        in_bucket = (lengths > lower) & (lengths <= upper)
        if in_bucket.any():
            yield starts[in_bucket], lengths[in_bucket]


def _merge_vectorised(
    vocabulary: PieceVocabulary,
    symbols: _SymbolBuffer,
    starts: np.ndarray,
    lengths: np.ndarray,
):
    """Merge many short segments at once. Each matrix row is one segment's queue, and each step pops its best merge."""
    ids, width = symbols.ids, int(lengths.max())
    columns = np.arange(width, dtype=np.int8)
    rank_matrix = np.full((len(starts), width), _MAX_RANK, np.int32)
    ranks = rank_matrix.reshape(-1)
    candidates = np.empty(rank_matrix.size, np.int64)
    next_pos = np.tile(columns + 1, len(starts))
    prev_pos = np.tile(columns - 1, len(starts))

    def enqueue_merges(cells: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        candidates[cells] = merged_ids = vocabulary.merged(left, right)
        ranks[cells] = vocabulary.ranks[merged_ids]

    rows, lefts = np.nonzero(columns < lengths[:, None] - 1)
    enqueue_merges(
        rows * width + lefts, ids[starts[rows] + lefts], ids[starts[rows] + lefts + 1]
    )
    active_rows = np.arange(len(starts))
    while len(active_rows):
        lefts = rank_matrix.take(active_rows, axis=0).argmin(axis=1)
        best_cells = active_rows * width + lefts
        pending = np.flatnonzero(ranks[best_cells] != _MAX_RANK)
        active_rows = active_rows[pending]
        lefts = lefts[pending]
        pieces = candidates[best_cells[pending]]
        ranks[best_cells] = _MAX_RANK

        accepted = np.flatnonzero(~symbols.skips(starts[active_rows] + lefts, pieces))
        rows = active_rows[accepted]
        lefts = lefts[accepted]
        pieces = pieces[accepted]
        row_offsets = rows * width
        row_starts = starts[rows]
        rights = next_pos[row_offsets + lefts]
        predecessors = prev_pos[row_offsets + lefts]
        successors = next_pos[row_offsets + rights]
        ids[row_starts + lefts], ids[row_starts + rights] = pieces, _ABSORBED
        ranks[row_offsets + rights], next_pos[row_offsets + lefts] = (
            _MAX_RANK,
            successors,
        )

        idx = np.flatnonzero(predecessors >= 0)
        enqueue_merges(
            row_offsets[idx] + predecessors[idx],
            ids[row_starts[idx] + predecessors[idx]],
            pieces[idx],
        )
        idx = np.flatnonzero(successors < lengths[rows])
        enqueue_merges(
            row_offsets[idx] + lefts[idx],
            pieces[idx],
            ids[row_starts[idx] + successors[idx]],
        )
        prev_pos[row_offsets[idx] + successors[idx]] = lefts[idx]


def _merge_with_heap(
    vocabulary: PieceVocabulary, symbols: _SymbolBuffer, start: int, length: int
) -> None:
    """Merge one long segment using a heap, in O(n log n) time for a segment of length n."""
    ids = symbols.ids[start : start + length].tolist()
    next_pos = list(range(1, length + 1))
    prev_pos = list(range(-1, length))
    heap = []

    def enqueue_merge(left: int, right: int) -> None:
        if (
            left >= 0
            and right < length
            and (pair := _pack_pair(ids[left], ids[right])) in vocabulary.merge_keys
        ):
            piece = int(vocabulary.merge_results[vocabulary.merge_keys.get_loc(pair)])
            heapq.heappush(
                heap, (int(vocabulary.ranks[piece]), left, right, pair, piece)
            )

    for left in range(length - 1):
        enqueue_merge(left, left + 1)
    while heap:
        _, left, right, pair, piece = heapq.heappop(heap)
        is_stale = _pack_pair(ids[left], ids[right]) != pair
        if not (
            is_stale or symbols.skips(np.array([start + left]), np.array([piece]))[0]
        ):
            ids[left], ids[right] = piece, _ABSORBED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            enqueue_merge(prev_pos[left], left)
            enqueue_merge(left, next_pos[left])
    symbols.ids[start : start + length] = ids
