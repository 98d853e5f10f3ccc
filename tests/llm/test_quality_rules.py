"""Tests for text statistics and the quality rule cascade, using synthetic texts."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillgauge.llm.quality_rules import (
    DEFAULT_RULES,
    Rule,
    RuleProfile,
    apply_quality_rules,
    find_first_failed_rules,
    order_rules,
    profile_rules,
    run_rule_cascade,
)
from rillgauge.llm.text_statistics import STATISTICS, TextBatch
from rillgauge.llm.words import iter_text_slices
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_digits": sum(map(text.count, "0123456789")),
        "n_exclamations": text.count("!"),
        "n_pauses": sum(map(text.count, ".,;:?")),
        "n_capital_words": sum(word.isupper() for word in words),
        "n_distinct_words": len(set(words)),
        "top_word_count": max(Counter(words).values(), default=0),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + i
                for n, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for i in range(3)
            }
        ),
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aaAÉ😀#1!.   \n\n\t\u00a0", max_size=40)
        | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=6,
    )
)
def test_statistics_match_reference_regardless_of_batch_slicing(texts):
    batches = [
        TextBatch(text_slice)
        for text_slice in iter_text_slices(pa.array(texts, pa.string()), 50)
    ]
    actual = [
        {name: batch[name][n] for name in STATISTICS}
        for batch in batches
        for n in range(len(batch.texts))
    ]
    assert actual == [compute_expected_counts(text) for text in texts]


def build_rejected_texts_by_rule():
    rng = random.Random(1)
    words = generate_text(rng, 80).split()
    return {
        None: " ".join(words[:50]),
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "odd_word_length": " ".join(word * 12 for word in words),
        "many_symbols": " ".join(word + "##" for word in words),
        "mostly_digits": " ".join(str(rng.randrange(10**6)) for _ in words),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\n".join(rng.choices(words[:30], k=80)),
        "one_word_dominates": " buy ".join(words),
    }


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    texts_by_rule = build_rejected_texts_by_rule()
    expected = [(n, rule, rule is None) for n, rule in enumerate(texts_by_rule)]
    docs = documents(spark, texts_by_rule.values())
    for result_df in (
        apply_quality_rules(docs),
        run_rule_cascade(docs, DEFAULT_RULES[::-1]),
    ):
        assert_same_rows(result_df.select("doc_id", "rejected_by", "kept"), expected)


def test_cascade_skips_later_statistics_for_rejected_texts(monkeypatch):
    evaluated_texts = []
    count_digits = STATISTICS["n_digits"]
    monkeypatch.setitem(
        STATISTICS,
        "n_digits",
        lambda batch: evaluated_texts.extend(batch.texts.to_pylist())
        or count_digits(batch),
    )
    rules = [Rule("short", "n_words", below=2), Rule("digits", "n_digits", above=0)]
    assert find_first_failed_rules(
        TextBatch(pa.array(["1", "a 1", "a b"])), rules
    ).to_pylist() == ["short", "digits", None]
    assert evaluated_texts == ["a 1", "a b"]


def test_profile_counts_failed_rule_combinations_and_times_each_statistic(spark):
    rules = [Rule("short", "n_words", below=2), Rule("digits", "n_digits", above=0)]
    profile = profile_rules(documents(spark, ["1", "2", "a 1", "a b", None]), rules)
    assert {
        tuple(sorted(names)): doc_count for names, doc_count in profile.outcomes.items()
    } == {
        ("digits", "short"): 2,
        ("digits",): 1,
        ("short",): 1,
        (): 1,
    }
    assert (
        profile.seconds.keys() == {"n_words", "n_digits"}
        and min(profile.seconds.values()) > 0
    )


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    statistic_by_rule = {
        "dear": "n_repeat_words",
        "echo": "n_symbols",
        "cheap": "n_words",
        "rare": "n_digits",
    }
    rules = [
        Rule(name, statistic, above=0) for name, statistic in statistic_by_rule.items()
    ]
    outcomes = {
        frozenset({"cheap", "echo"}): 30,
        frozenset({"dear"}): 50,
        frozenset({"rare"}): 10,
        frozenset(): 10,
    }
    profile = RuleProfile(
        outcomes,
        {"n_repeat_words": 20.0, "n_symbols": 1.5, "n_words": 1.0, "n_digits": 1.0},
    )
    assert [rule.name for rule in order_rules(rules, profile)] == [
        "cheap",
        "rare",
        "dear",
        "echo",
    ]
    assert order_rules(rules, profile, known=["n_repeat_words"])[0].name == "dear"


def test_handles_edge_case_duplicate_and_very_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 300_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "n_words")
    result_df = apply_quality_rules(docs, report=list(STATISTICS))
    expected = [
        (n, *compute_expected_counts(text or "").values(), n == len(texts) - 1)
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", *STATISTICS, "kept"), expected)
    assert_extra_columns_preserved(result_df)


def test_unknown_statistic_raises_value_error():
    with pytest.raises(ValueError, match="n_vowels"):
        Rule("vowels", "n_vowels", above=1)
