"""Per-text count statistics, computed lazily and cached."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rillgauge.llm.words import (
    Words,
    map_text_slices,
    get_bytes_and_offsets,
    segment_sums,
)

SYMBOLS = b"#*$%&|<>"


class TextBatch:
    """A batch of texts with cached statistics: ``batch["n_words"]`` returns an array with one count per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self._known: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = STATISTICS[name](self).astype(np.int64)
        return self._known[name]

    @cached_property
    def words(self) -> Words:
        """The words of all texts in the batch."""
        return Words.of(self.texts)

    @cached_property
    def word_types(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's type id, shared by identical words within the same text, and the row index of each type id."""
        codes, distinct_words = self.words.coded
        type_ids, keys = pd.factorize(self.words.rows * len(distinct_words) + codes)
        return type_ids, keys // max(len(distinct_words), 1)

    def narrowed(self, mask: np.ndarray) -> "TextBatch":
        """Return a batch filtered by ``mask``, reusing the tokenised words and cached statistics."""
        batch = TextBatch(self.texts.filter(mask))
        batch.words = self.words.of_texts(mask)
        batch._known = {name: counts[mask] for name, counts in self._known.items()}
        return batch


def text_statistics(text: Column, names: Sequence[str]) -> Column:
    """Return a struct column of the named ``STATISTICS``. The text column must not contain nulls."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        batch = TextBatch(texts)
        return pa.StructArray.from_arrays([batch[name] for name in names], names)

    @arrow_udf(", ".join(f"{name} bigint" for name in names))
    def statistics(texts: pa.Array) -> pa.Array:
        return map_text_slices(compute_statistics, texts)

    return statistics(text)


def _make_char_counter(characters: bytes) -> Callable[[TextBatch], np.ndarray]:
    byte_mask = np.isin(np.arange(256), list(characters))

    def count_chars(batch: TextBatch) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(batch.texts)
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))

    return count_chars


def _make_word_aggregator(
    word_fn: Callable[[pa.Array], pa.Array],
) -> Callable[[TextBatch], np.ndarray]:
    return lambda batch: segment_sums(
        word_fn(batch.words.values).to_numpy(zero_copy_only=False), batch.words.offsets
    )


def _get_non_blank_lines(batch: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines and the row index of each line's text."""
    line_lists = pc.split_pattern(batch.texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.and_not(
        pc.greater(pc.binary_length(lines), 0), pc.ascii_is_space(lines)
    )
    return (
        lines.filter(is_non_blank),
        pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy(),
    )


def _count_duplicate_lines(batch: TextBatch) -> np.ndarray:
    lines, rows = _get_non_blank_lines(batch)
    is_duplicate = pd.Index(
        rows * len(lines) + lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return np.bincount(rows[is_duplicate], minlength=len(batch.texts))


def _top_word_count(batch: TextBatch) -> np.ndarray:
    type_ids, rows = batch.word_types
    max_counts = np.zeros(len(batch.texts), np.int64)
    np.maximum.at(max_counts, rows, np.bincount(type_ids))
    return max_counts


def _count_repeated_trigram_words(batch: TextBatch) -> np.ndarray:
    type_ids = batch.word_types[0]
    rows = batch.words.rows
    bigram_ids = pd.factorize(type_ids[:-1] * len(type_ids) + type_ids[1:])[0]
    # A trigram can only repeat if its leading bigram does, which prunes most candidates.
    starts = np.flatnonzero(
        (np.bincount(bigram_ids)[bigram_ids[:-1]] > 1) & (rows[:-2] == rows[2:])
    )
    starts = starts[
        pd.Index(bigram_ids[starts] * len(type_ids) + type_ids[starts + 2]).duplicated(
            keep=False
        )
    ]
    in_repeated_trigram = np.zeros(len(type_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    return segment_sums(in_repeated_trigram, batch.words.offsets)


STATISTICS: dict[str, Callable[[TextBatch], np.ndarray]] = {
    "n_words": lambda batch: batch.words.counts,
    # Total length of all words, in code points.
    "word_chars": _make_word_aggregator(lambda words: pc.utf8_length(words)),
    "n_symbols": _make_char_counter(SYMBOLS),
    "n_digits": _make_char_counter(b"0123456789"),
    "n_exclamations": _make_char_counter(b"!"),
    "n_pauses": _make_char_counter(b".,;:?"),
    # Words with at least one uppercase letter and no lowercase letters.
    "n_capital_words": _make_word_aggregator(lambda words: pc.utf8_is_upper(words)),
    "n_distinct_words": lambda batch: np.bincount(
        batch.word_types[1], minlength=len(batch.texts)
    ),
    "top_word_count": _top_word_count,
    # Non-blank lines, and those among them that duplicate an earlier line.
    "n_lines": lambda batch: np.bincount(
        _get_non_blank_lines(batch)[1], minlength=len(batch.texts)
    ),
    "n_dup_lines": _count_duplicate_lines,
    # Words in trigrams that occur more than once in the text, including the first occurrence.
    "n_repeat_words": _count_repeated_trigram_words,
}
