"""Vectorised text processing on flat Arrow and NumPy arrays, avoiding per-word Python overhead."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20
"""Bytes of text a task processes at a time. Its memory use is a fixed multiple of this plus the longest text."""


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, length) of consecutive row slices, each ending with the row that brings its size to ``limit``."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        _release_unused_memory()
        stop = min(
            len(ends),
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit)) + 1,
        )
        yield start, stop - start
        start = stop
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused memory, as Arrow's and NumPy's allocators would each retain their peak in reused Python workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Iterate over the texts in slices of about ``limit`` bytes. Individual texts are never split."""
    return (
        texts.slice(*bounds)
        for bounds in slice_bounds(pc.binary_length(texts).to_numpy(), limit)
    )


def map_text_slices(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``func``, which returns one value per text, over :func:`iter_text_slices` and concatenate the results."""
    return pa.concat_arrays(
        [func(text_slice) for text_slice in iter_text_slices(texts, limit)]
        or [func(texts)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each segment. Empty segments sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one byte string per segment of ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and each text's offset into them."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string. Intended for the distinct words of a batch."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass
class Words:
    """The words of a batch of texts, as a flat array with per-text offsets. Words are delimited by ASCII whitespace."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise ``texts``, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        values = token_lists.flatten()
        non_empty = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(non_empty),
            lengths_to_offsets(segment_sums(non_empty, token_lists.offsets.to_numpy())),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """The dictionary encoding of the words, as (indices, dictionary)."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def of_texts(self, mask: np.ndarray) -> "Words":
        """Return the words of the texts selected by the boolean ``mask``."""
        return Words(
            self.values.filter(np.repeat(mask, self.counts)),
            lengths_to_offsets(self.counts[mask]),
        )
