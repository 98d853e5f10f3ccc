"""Tests for chunking and packing against the tokenizer and a naive best-fit reference, using synthetic texts."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rillgauge.llm import packing
from rillgauge.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenise_and_chunk,
    pack_chunks,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df


def collect_validated_sequences(packed_df, capacity):
    """Return each sequence's rows in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: (row.offset, row.length)):
        assert (
            row.offset
            == sum(previous.length for previous in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(sizes, max_open_bins):
    bins, free_spaces, used_by_bin = OpenBins(20, max_open_bins), [], defaultdict(int)
    for size in sizes:
        space = min((space for space in free_spaces if space >= size), default=20)
        if space < 20:
            free_spaces.remove(space)
        elif len(free_spaces) == max_open_bins and size < 20:
            free_spaces.remove(min(free_spaces))
        free_spaces += [space - size] * (space > size)

        bin_id, offset = bins.place(size)
        assert (
            offset == used_by_bin[bin_id] == 20 - space
            and bins.open == len(free_spaces) <= max_open_bins
        )
        used_by_bin[bin_id] += size


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunk_ids_match_tokenizer_output(spark, tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(packing, "_SLICE_BYTES", 300)
    monkeypatch.setattr(packing, "_MAX_REMEMBERED_WORDS", 200)
    rng = random.Random(26)
    parts = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "a",
        "é",
        "7",
        "'s",
        "'",
        ".",
        "<|endoftext|>",
        "—",
        "\x1f",
    ]
    parts += ["\n\n", "\r\n", "word", ",", "...", "?!", ")", "'ll"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=12)) for _ in range(4000)),
        generate_text(rng, 50_000),
    ]
    texts += [" a" * count for count in (62, 63, 64, 127)] + [
        "ends in blank lines\n\n",
        "starts with a word",
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    docs = with_conflicting_columns(documents(spark, texts), "ids")
    assert_same_rows(
        tokenise_and_chunk(docs, str(tokenizer_dir / name), end_id=2, capacity=64),
        expected,
    )


def test_packing_is_efficient_with_skewed_lengths(spark):
    rng = random.Random(27)
    lengths = [rng.randint(1, 700) if n % 3 else 333 for n in range(6000)]
    chunks_df = with_conflicting_columns(
        create_df(spark, "length bigint", [(length,) for length in lengths]),
        "offset",
        "shard",
    )
    packed_df = pack_chunks(chunks_df, 1024, open_bins=1000, shard_pieces=2000)
    sequences = collect_validated_sequences(packed_df, 1024)
    assert sorted(row.length for rows in sequences.values() for row in rows) == sorted(
        lengths
    )
    assert len(sequences) < 1.015 * sum(lengths) / 1024
    assert_extra_columns_preserved(packed_df)


def test_invalid_lengths_get_null_sequence_id_and_offset(spark):
    packed_df = pack_chunks(
        create_df(spark, "length int", [(None,), (-1,), (11,), (10,)]), capacity=10
    )
    assert_same_rows(
        packed_df, [(None, None, None), (-1, None, None), (11, None, None), (10, 0, 0)]
    )


def test_assemble_sequences_concatenates_chunks(spark, tokenizer_dir):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (None, 1, 1)],
    )
    packed_df = pack_chunks(
        tokenise_and_chunk(
            docs, str(tokenizer_dir / "byte_bpe_50k.json"), end_id=2, capacity=16
        ),
        16,
    )
    expected = [
        (
            sequence_id,
            sum(row.length for row in rows),
            b"".join(row.ids for row in rows),
            [row.offset for row in rows],
        )
        for sequence_id, rows in collect_validated_sequences(packed_df, 16).items()
    ]
    assert packed_df.filter("piece = 0").count() == docs.count()
    assert_same_rows(assemble_sequences(packed_df), expected)
