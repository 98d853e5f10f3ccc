"""Heuristic quality rules, applied as a cascade that short-circuits at the first rule a document fails.

Rule order affects the cost of filtering, but not which documents are kept. The order is therefore chosen greedily on
a sample, by rejections per unit cost (Babu et al., "Adaptive ordering of pipelined stream filters", 2004).
"""

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from rillgauge.llm.frames import sanitise_text, with_struct_fields
from rillgauge.llm.text_statistics import STATISTICS, TextBatch
from rillgauge.llm.words import map_text_slices


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``statistic`` is ``below`` or ``above`` a threshold. A value equal to a threshold passes.

    If ``per`` is set, the thresholds are percentages of that statistic.
    """

    name: str
    statistic: str
    per: str | None = None
    below: float | None = None
    above: float | None = None

    def __post_init__(self):
        if unknown := self.needs - STATISTICS.keys():
            raise ValueError(
                f"Rule {self.name} names unknown statistics: {sorted(unknown)}."
            )

    @property
    def needs(self) -> set[str]:
        """The names of the statistics that this rule requires."""
        return {self.statistic, self.per} - {None}

    def rejects(self, batch: TextBatch) -> np.ndarray:
        """Return a mask of the texts that fail this rule."""
        value, scale = (
            (100 * batch[self.statistic], batch[self.per])
            if self.per
            else (batch[self.statistic], 1)
        )
        failed = np.zeros(len(value), bool)
        if self.below is not None:
            failed |= value < self.below * scale
        if self.above is not None:
            failed |= value > self.above * scale
        return failed


# Thresholds that ordinary prose passes in any language with space-delimited words.
DEFAULT_RULES = (
    Rule("too_few_words", "n_words", below=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", above=50),
    Rule("odd_word_length", "word_chars", per="n_words", below=200, above=2000),
    Rule("many_symbols", "n_symbols", per="n_words", above=25),
    Rule("mostly_digits", "n_digits", per="word_chars", above=50),
    Rule("shouting", "n_capital_words", per="n_words", above=60),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", above=50),
    Rule("one_word_dominates", "top_word_count", per="n_words", above=30),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profile of a sample: the document count per combination of failed rules, and the CPU time per statistic."""

    outcomes: Mapping[frozenset[str], int]
    seconds: Mapping[str, float]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 2000, seed: int = 0
) -> RuleProfile:
    """Profile every rule on about ``sample_rows`` documents sampled from the whole table."""
    stat_names = sorted(set().union(*(rule.needs for rule in rules)))

    def profile_slice(texts: pa.Array) -> pa.Array:
        batch, timings = TextBatch(texts), []
        for name in stat_names:
            # Time each statistic on a separate batch so that results cached by another do not understate its cost.
            isolated_batch = batch.narrowed(np.ones(len(texts), bool))
            start_time = time.thread_time()
            STATISTICS[name](isolated_batch)
            timings.append(
                np.full(len(texts), (time.thread_time() - start_time) / len(texts))
            )
        rule_masks = [(rule.name, rule.rejects(batch)) for rule in rules]
        failed = [
            [name for name, rejected in rule_masks if rejected[row]]
            for row in range(len(texts))
        ]
        return pa.StructArray.from_arrays(
            [pa.array(failed, pa.list_(pa.string())), *timings], ["broken", *stat_names]
        )

    @arrow_udf(
        ", ".join(["broken array<string>", *(f"{name} double" for name in stat_names)])
    )
    def profile_udf(texts: pa.Array) -> pa.Array:
        return map_text_slices(profile_slice, texts)

    sample_df = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed
    )
    profile_df = sample_df.select(profile_udf(sanitise_text()).alias("trial")).select(
        "trial.*"
    )
    totals = (
        profile_df.groupBy("broken")
        .agg(F.count("*").alias("docs"), *(F.sum(n).alias(n) for n in stat_names))
        .collect()
    )
    return RuleProfile(
        {frozenset(row.broken): row.docs for row in totals},
        {name: sum(row[name] for row in totals) for name in stat_names},
    )


def order_rules(
    rules: Sequence[Rule], profile: RuleProfile, known: Sequence[str] = ()
) -> list[Rule]:
    """Order rules greedily by rejections per second on the remaining sample. Ties keep their input order.

    A statistic has no cost if an earlier rule already computes it or if it is listed in ``known``.
    """
    pending, ordered, computed, remaining = (
        list(rules),
        [],
        set(known),
        dict(profile.outcomes),
    )

    def rejections_per_second(rule: Rule) -> float:
        # Smooth by half a document and a microsecond so that rules with no rejections or no cost can still be ranked.
        rejected = 0.5 + sum(
            count for failed, count in remaining.items() if rule.name in failed
        )
        return rejected / (
            1e-6 + sum(profile.seconds[name] for name in rule.needs - computed)
        )

    while pending:
        best_rule = max(pending, key=rejections_per_second)
        pending.remove(best_rule)
        ordered.append(best_rule)
        computed |= best_rule.needs
        remaining = {
            failed: count
            for failed, count in remaining.items()
            if best_rule.name not in failed
        }
    return ordered


def find_first_failed_rules(batch: TextBatch, rules: Sequence[Rule]) -> pa.Array:
    """Return the name of the first rule that each text fails, or null. Rejected texts skip all later rules."""
    rule_names = np.full(len(batch.texts), None)
    remaining = np.arange(len(batch.texts))
    for rule in rules:
        failed = rule.rejects(batch)
        if failed.any():
            rule_names[remaining[failed]] = rule.name
            remaining = remaining[~failed]
            batch = batch.narrowed(~failed)
    return pa.array(rule_names, pa.string())


def run_rule_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply ``rules`` in the given order, adding the ``report`` statistics, ``rejected_by`` and ``kept``."""

    def evaluate_slice(texts: pa.Array) -> pa.Array:
        batch = TextBatch(texts)
        stats = [batch[name] for name in report]
        rejected_by = find_first_failed_rules(batch, rules)
        return pa.StructArray.from_arrays(
            [*stats, rejected_by, rejected_by.is_null()],
            [*report, "rejected_by", "kept"],
        )

    @arrow_udf(
        ", ".join(
            [
                *(f"{name} bigint" for name in report),
                "rejected_by string",
                "kept boolean",
            ]
        )
    )
    def cascade(texts: pa.Array) -> pa.Array:
        return map_text_slices(evaluate_slice, texts)

    return with_struct_fields(docs, cascade(sanitise_text()))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Evaluate each full ``text`` without a shuffle, adding ``kept``, ``rejected_by`` and the ``report`` statistics.

    The ``sample_rows`` sampled documents only determine the rule order. ``rejected_by`` is the first failed rule in
    that order, so it can vary between runs for a text that fails several rules; ``kept`` is deterministic. Null text
    is treated as empty, with all counts 0. Duplicate rows get the same result, and empty input produces empty output.
    """
    return run_rule_cascade(
        docs,
        order_rules(rules, profile_rules(docs, rules, sample_rows), report),
        report,
    )
