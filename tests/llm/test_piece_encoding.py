"""Tests for BPE-dropout against SentencePiece and a naive reference encoder, using synthetic texts."""

import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import lit, xxhash64

from rillgauge.llm.piece_encoding import PieceVocabulary, decode_pieces, encode_pieces
from rillgauge.llm.words import splitmix64
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

RNG = random.Random(3)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "The internationalisation of measurements, unsurprisingly, took longer than expected.",
    "a" + " " * 37 + "b" + " " * 90 + "=" * 100,
    "".join(RNG.choices(["the", "in", "er", "on", "at"], k=80)),
    *(generate_text(RNG, 20) for _ in range(10)),
    *("".join(RNG.choices("ab é\n語🜁.", k=30)) for _ in range(20)),
]


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return PieceVocabulary.load(tokenizer_dir / "piece_bpe_32k.model")


def encode_to_ids(spark, vocabulary, texts, **kwargs):
    return [
        row.ids
        for row in encode_pieces(
            documents(spark, texts), vocabulary, **kwargs
        ).collect()
    ]


def reference_bpe_encode(processor, text, key, dropout):
    def is_merge_dropped(position, piece_id):
        return (
            int(
                splitmix64(
                    np.array([(key + position + (piece_id << 32)) % 2**64], np.uint64)
                )[0]
            )
            >> 32
            < dropout * 2**32
        )

    symbols = list(enumerate(("▁" + text).replace(" ", "▁"))) if text else []
    while True:
        pairs = [
            (n, a[0], processor.piece_to_id(a[1] + b[1]))
            for n, (a, b) in enumerate(zip(symbols, symbols[1:]))
        ]
        candidates = [
            (-processor.get_score(piece_id), n)
            for n, position, piece_id in pairs
            if piece_id and not is_merge_dropped(position, piece_id)
        ]
        if not candidates:
            break
        n = min(candidates)[1]
        symbols[n : n + 2] = [(symbols[n][0], symbols[n][1] + symbols[n + 1][1])]
    pieces_per_symbol = (
        [s] if processor.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    )
    return [
        processor.piece_to_id(piece) for pieces in pieces_per_symbol for piece in pieces
    ]


def test_ids_match_sentencepiece_without_dropout(spark, vocabulary, library):
    texts = [*TEXTS, generate_text(RNG, 120_000), "thein" * 4000]
    assert encode_to_ids(spark, vocabulary, texts, dropout=0) == [
        library.encode(text or "") for text in texts
    ]


@pytest.mark.parametrize("dropout", [0.125, 0.5, 1.0])
def test_dropout_matches_reference_encoder(spark, vocabulary, library, dropout):
    docs = documents(spark, TEXTS).withColumn("key", xxhash64(lit(7), "doc_id"))
    for row in encode_pieces(docs, vocabulary, dropout, seed=7).collect():
        assert row.ids == reference_bpe_encode(library, row.text, row.key, dropout)


def test_segmentations_vary_with_seed_and_key_but_not_between_runs(spark, vocabulary):
    text = generate_text(RNG, 200)
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, text), (1, text), (2, text), (None, text), (None, text)],
    )

    def collect_segmentations(df, seed):
        return {
            (row.doc_id, tuple(row.ids))
            for row in encode_pieces(df, vocabulary, seed=seed).collect()
        }

    baseline = collect_segmentations(docs, 0)
    assert len(baseline) == len({ids for _, ids in baseline}) == 3
    assert baseline == collect_segmentations(docs.repartition(2), 0)
    assert baseline.isdisjoint(collect_segmentations(docs, 1))


def test_encode_decode_round_trip_with_dropout(spark, vocabulary, library):
    docs = with_conflicting_columns(
        documents(spark, [*TEXTS, "a▁b ▁", generate_text(RNG, 120_000)]),
        "ids",
        "decoded",
    )
    decoded_df = decode_pieces(encode_pieces(docs, vocabulary, dropout=0.3), vocabulary)
    for row in decoded_df.collect():
        assert row.decoded == library.decode(row.ids) == (row.text or "")
    assert_extra_columns_preserved(decoded_df)


def test_decode_skips_control_and_invalid_ids_and_replaces_invalid_utf8(
    spark, vocabulary, library
):
    word_id = library.piece_to_id("▁river")
    lead_byte_id = library.piece_to_id("<0xC3>")
    df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([1, word_id, None, -5, 10**6, word_id, 2],), ([lead_byte_id],)],
    )
    assert [row.decoded for row in decode_pieces(df, vocabulary).collect()] == [
        "",
        "river river",
        "\ufffd",
    ]
