"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison of synthetic near-duplicates."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillgauge.llm import jaccard_join, shingles
from rillgauge.llm.jaccard_join import JaccardJoin
from rillgauge.llm.prefix_signatures import PrefixScheme, parity_bitmap
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, create_df


def build_shingle_set(text, width):
    words = split_words(text, lower=True)
    return frozenset(
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"w{rng.randrange(10**6)}"]
    return " ".join(words)


def generate_near_duplicates():
    rng = random.Random(22)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two WORDS"]
    shared_prefix = generate_text(rng, 60)
    for length in (4, 9, 17, 33, 66, 130):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(25)
        ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 40))}" for _ in range(30)
    ]
    texts += itertools.accumulate(
        range(30),
        lambda text, _: apply_random_edits(rng, text, 1),
        initial=generate_text(rng, 80),
    )
    return rng.sample(texts, len(texts))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 150),
    st.integers(0, 25),
    st.integers(0, 25),
    st.integers(0, 2**32),
    st.sampled_from([3, 9, 40]),
)
def test_similar_sets_share_a_signature_within_overlap_bound(
    overlap, only_a, only_b, seed, max_frequency
):
    rng = np.random.default_rng(seed)
    union_size = overlap + only_a + only_b
    scheme = PrefixScheme(100 * overlap // union_size, class_limits=(2, 5))
    tokens = rng.integers(-(2**62), 2**62, union_size)
    frequencies = rng.integers(2, max_frequency + 1, union_size)
    sides = (slice(0, only_a + overlap), slice(only_a, union_size))
    a, b = (
        scheme.signatures(len(tokens[side]), tokens[side], frequencies[side])
        for side in sides
    )
    assert any(
        min(a[signature], b[signature]) >= overlap for signature in a.keys() & b.keys()
    )
    differing_bits = parity_bitmap(tokens[sides[0]]) ^ parity_bitmap(tokens[sides[1]])
    assert np.bitwise_count(differing_bits.view(np.uint64)).sum() <= only_a + only_b


def test_indexes_rare_tokens_individually_and_frequent_tokens_in_linearly_many_combinations():
    tokens = np.random.default_rng(23).integers(0, 2**62, 20_000)
    scheme = PrefixScheme(90, (16, 4096))
    rare, frequent, very_frequent = (
        scheme.signatures(20_000, tokens, np.full(20_000, n)) for n in (2, 100, 10**6)
    )
    assert rare.keys() == set(np.sort(tokens)[:2001].tolist())
    for signatures in (frequent, very_frequent):
        assert (
            signatures.keys().isdisjoint(tokens.tolist()) and len(signatures) < 20_000
        )


@pytest.mark.parametrize(
    ("width", "percent", "class_limits"),
    [(3, 90, (16, 4096)), (5, 80, (2, 12)), (1, 60, (4,))],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, width, percent, class_limits
):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 7)
    monkeypatch.setattr(shingles, "_BUCKET_SHINGLES", 1000)
    texts = generate_near_duplicates()
    shingle_sets = [build_shingle_set(text, width) for text in texts]
    classes = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    components, links = list(classes), []
    for a, b in itertools.combinations(sorted(set(classes)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a] | shingle_sets[b])
        if overlap and 100 * overlap >= percent * union_size:
            links.append((a, b, overlap / union_size))
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]

    join = JaccardJoin(documents(spark, texts), width, percent, class_limits)
    assert_same_rows(
        join.classes(), zip(itertools.count(), map(len, shingle_sets), classes)
    )
    assert_same_rows(join.links(), links)
    assert_same_rows(
        join.components(), zip(itertools.count(), map(len, shingle_sets), components)
    )


def test_merges_large_near_duplicate_cluster_without_verifying_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(24)
    pair_counts = []
    original_verify = JaccardJoin._verified
    original = generate_text(rng, 200)

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.select("a.node", "b.node").distinct().count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components_df = JaccardJoin(
        documents(spark, [apply_random_edits(rng, original, 1) for _ in range(600)])
    ).components()
    assert_same_rows(components_df.groupBy("component_id").count(), [(0, 600)])
    assert sum(pair_counts) < 600 * 20


def test_deduplication_keeps_one_row_per_component_with_large_scale_plans(
    spark, large_scale_plans
):
    long_text = generate_text(random.Random(25), 50_000)
    boundary_text = " ".join("abcdefghi")
    rows = [
        (5, long_text),
        (4, f"{long_text} more"),
        (4, f"{long_text} more"),
        (None, long_text),
        (1, None),
        (2, ""),
        (2, ""),
    ]
    rows += [
        (7, boundary_text),
        (8, boundary_text[:-2]),
        (9, boundary_text[4:]),
        (None, "alone"),
        (None, "ALONE"),
        (7, "same id"),
    ]
    deduplicated_df = JaccardJoin(
        with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows), "stays")
    ).deduplicated()
    expected = [
        (4, len(long_text) + 5),
        (1, None),
        (2, 0),
        (2, 0),
        (7, 17),
        (9, 13),
        (None, 5),
        (7, 7),
    ]
    assert_same_rows(deduplicated_df.selectExpr("doc_id", "length(text)"), expected)
    assert_extra_columns_preserved(deduplicated_df)
