"""Score whole documents with a GRU language model trained on the corpus itself.

A token is an ASCII-lowercased word or the end-of-sequence (EOS) marker. The network reads and predicts symbols (token
classes): each of the most frequent tokens has a dedicated symbol, and all others are hashed into buckets by suffix.
Within a symbol, a token's probability is proportional to its training count plus 0.5. This keeps the network at a
fixed size, while the full token vocabulary is stored in a Spark table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from rillgauge.llm.frames import broadcast_model, sanitise_text
from rillgauge.llm.gru import Network, Trainer
from rillgauge.llm.words import (
    Words,
    to_list_array,
    map_text_slices,
    lengths_to_offsets,
    get_bytes_and_offsets,
    segment_sums,
    splitmix64,
    iter_text_slices,
)
from rillgauge.runtime.scratch import materialise, materialise_with_counts

EOS_TOKEN = ""
"""The end-of-sequence token appended to every text."""

_SMOOTHING = 0.5
_MAX_TOKEN_BYTES = 64
_COUNTING_SLICE_BYTES = 8 << 20
# Bytes of text per inference call; large enough to keep the network's batch full even when one text is very long.
_NETWORK_SLICE_BYTES = 32 << 20


@dataclass(frozen=True)
class SymbolVocabulary:
    """Maps tokens to symbol ids. ``numbers`` holds the ids of ``own_tokens``, then those of the suffix buckets."""

    own_tokens: pa.Array
    numbers: np.ndarray

    @property
    def end(self) -> int:
        """The symbol id of ``EOS_TOKEN``, which is the first entry in ``own_tokens``."""
        return int(self.numbers[0])

    def spell(self, words: Words) -> np.ndarray:
        """Encode all texts as one flat array of symbol ids, appending the EOS symbol to each text."""
        token_indices = (
            pc.index_in(words.values, self.own_tokens).fill_null(-1).to_numpy()
        )
        bucket_indices = len(self.own_tokens) + _suffix_buckets(
            words.values, len(self.numbers) - len(self.own_tokens)
        )
        return np.insert(
            self.numbers[np.where(token_indices >= 0, token_indices, bucket_indices)],
            words.offsets[1:],
            self.end,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``count`` of each training ``token``, the network and smoothed symbol counts (``masses``)."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: SymbolVocabulary
    masses: np.ndarray
    network: Network


def fit_language_model(
    docs: DataFrame,
    hidden_size: int = 16,
    own_tokens: int = 256,
    endings: int = 192,
    rounds: int = 4,
    bptt_steps: int = 16,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> LanguageModel:
    """Count the tokens in all texts, then train the network for one epoch. Null texts are treated as empty.

    Documents are hashed into ``rounds`` splits, each twice the size of the previous one. In each round, every task
    trains a copy of the network on its partition, with backpropagation truncated to ``bptt_steps`` steps, and Spark
    averages the weights (McDonald, Hall and Mann, 2010). The result therefore depends slightly on the partitioning.
    Rows are not deduplicated. Empty input returns an untrained model with a uniform distribution over symbols.
    """
    texts = docs.select(
        xxhash64(lit(seed), "doc_id").alias("draw"), sanitise_text().alias("text")
    )
    counts, distinct_tokens, train_tokens = materialise_with_counts(
        _count_tokens(texts, endings), col("count")
    )
    vocabulary, symbol_counts = _build_symbol_vocabulary(counts, own_tokens, endings)
    network = Network.initial(symbol_counts, vocabulary.end, hidden_size, seed)
    split_bucket = pmod("draw", lit(2**rounds - 1)) + 1
    for round_index in range(rounds):
        round_texts = texts.filter(
            split_bucket.between(2**round_index, 2 ** (round_index + 1) - 1)
        ).select("text")
        network = _train_round(
            round_texts,
            vocabulary,
            network,
            learning_rate * 0.6**round_index,
            bptt_steps,
        )
    return LanguageModel(
        counts, train_tokens, distinct_tokens, vocabulary, symbol_counts, network
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, max_broadcast_tokens: int = 1 << 19
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the log10 probability of the full text, with the hidden state carried from its first token to its last.
    ``base_score`` is the smoothed unigram baseline; the difference shows how much the context explains.

    Counts for the ``max_broadcast_tokens`` most frequent tokens are broadcast. Only the rarer tokens need a shuffle
    join, so that join has no hot keys. A null or empty text is scored as a single ``EOS_TOKEN``. Each row is scored
    independently, even if its id is null or duplicated. Empty input returns an empty result.
    """
    top_tokens_and_counts = _get_top_tokens(model.counts, max_broadcast_tokens)
    model_broadcast = broadcast_model(
        docs.sparkSession,
        (*top_tokens_and_counts, model.alphabet, model.masses, model.network),
    )

    @arrow_udf(
        "n_tokens bigint, n_known bigint, log_counts double, log_context double, rare array<string>"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        return map_text_slices(
            lambda text_slice: _score_batch(text_slice, *model_broadcast.value),
            texts,
            _NETWORK_SLICE_BYTES,
        )

    rows = docs.select(
        struct("*").alias("row"), score_texts(sanitise_text()).alias("read")
    )
    output_row = (
        col("row").withField("n_tokens", col("read.n_tokens")).dropFields("text")
    )
    partial_scores = materialise(
        rows.select(
            output_row.alias("row"),
            "read.*",
            monotonically_increasing_id().alias("number"),
        )
    )
    rare_totals = (
        partial_scores.select("number", explode("rare").alias("token"))
        .join(model.counts.select("token", "count"), "token")
        .groupBy("number")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / _SMOOTHING)).alias("rare_gain"),
        )
    )
    log_counts = col("log_counts") + zeroifnull("rare_gain")
    log_total = math.log10(
        model.train_tokens + _SMOOTHING * (model.distinct_tokens + 1)
    )
    scored_row = (
        col("row")
        .withField("n_known", col("n_known") + zeroifnull("rare_known"))
        .withField("base_score", log_counts - col("n_tokens") * log_total)
        .withField("score", log_counts + col("log_context"))
    )
    return (
        partial_scores.join(rare_totals, "number", "left")
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def tokenise(texts: pa.Array) -> Words:
    """Split texts into ASCII-lowercased words, replacing any word longer than 64 bytes with its hash."""
    words = Words.of(pc.ascii_lower(texts))
    is_too_long = pc.greater(pc.binary_length(words.values), _MAX_TOKEN_BYTES)
    if is_too_long.true_count:
        digests = [
            " " + xxhash.xxh3_128_hexdigest(word)
            for word in words.values.filter(is_too_long).to_pylist()
        ]
        return Words(
            pc.replace_with_mask(
                words.values, is_too_long, pa.array(digests, words.values.type)
            ),
            words.offsets,
        )
    return words


def _suffix_buckets(tokens: pa.Array, endings: int) -> np.ndarray:
    """Hash the last two bytes of each token into one of ``endings`` buckets."""
    data, offsets = get_bytes_and_offsets(tokens)
    suffixes = (
        data[offsets[1:] - 1].astype(np.uint16) << 8
        | data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    )
    return (splitmix64(np.arange(1 << 16, dtype=np.uint64)) % endings).astype(np.int32)[
        suffixes
    ]


def _count_tokens(texts: DataFrame, endings: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["token", "ending", "count"]
        for batch in batches:
            yield pa.record_batch(
                [[EOS_TOKEN], np.zeros(1, np.int32), [len(batch)]], column_names
            )
            for text_slice in iter_text_slices(batch["text"], _COUNTING_SLICE_BYTES):
                tokens, counts = tokenise(text_slice).values.value_counts().flatten()
                yield pa.record_batch(
                    [tokens, _suffix_buckets(tokens, endings), counts], column_names
                )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "token string, ending int, count bigint"
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def _get_top_tokens(counts: DataFrame, limit: int) -> tuple[pa.Array, np.ndarray]:
    """Return ``EOS_TOKEN``, then up to ``limit`` top words, with counts. Ties are included or excluded together."""
    is_word = col("token") != EOS_TOKEN
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct counts.
    histogram = (
        counts.filter(is_word)
        .groupBy("count")
        .agg(count("*").alias("tokens"))
        .toArrow()
        .sort_by("count")
    )
    exceeds_limit = np.cumsum(histogram["tokens"].to_numpy()[::-1])[::-1] > limit
    count_threshold = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    table = (
        counts.filter(~is_word | (col("count") > count_threshold))
        .select("token", "count")
        .toArrow()
        .sort_by("token")
    )
    if not len(table):
        return pa.array([EOS_TOKEN]), np.zeros(1, np.int64)
    return table["token"].combine_chunks(), table["count"].to_numpy()


def _build_symbol_vocabulary(
    counts: DataFrame, own_tokens: int, endings: int
) -> tuple[SymbolVocabulary, np.ndarray]:
    """Assign symbol ids by descending smoothed count. Each suffix bucket reserves a count of 0.5 for unseen tokens."""
    top_tokens, top_counts = _get_top_tokens(counts, own_tokens)
    symbol_counts = np.concatenate([top_counts, np.zeros(endings)]) + _SMOOTHING
    remaining_counts = counts.filter(~col("token").isin(top_tokens.to_pylist()))
    for bucket, bucket_count in (
        remaining_counts.groupBy("ending")
        .agg(F.sum(col("count") + _SMOOTHING))
        .collect()
    ):
        symbol_counts[len(top_tokens) + bucket] += bucket_count
    order = np.argsort(-symbol_counts, kind="stable")
    return (
        SymbolVocabulary(
            top_tokens, np.argsort(order).astype(np.min_scalar_type(-3 * len(order)))
        ),
        symbol_counts[order],
    )


def _train_round(
    texts: DataFrame,
    vocabulary: SymbolVocabulary,
    network: Network,
    learning_rate: float,
    bptt_steps: int,
) -> Network:
    """Train a copy of ``network`` on each partition and return their average, weighted by token count."""
    network_broadcast = broadcast_model(texts.sparkSession, network)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network_broadcast.value, learning_rate, bptt_steps)
        for batch in batches:
            trainer.learn(
                np.concatenate(
                    [
                        vocabulary.spell(tokenise(text_slice))
                        for text_slice in iter_text_slices(batch["text"])
                    ]
                )
            )
        if trainer.symbols_seen:
            # Split the weights into blocks so that averaging is spread across many tasks.
            weights = trainer.network.weights
            blocks = to_list_array(
                weights, np.append(np.arange(0, len(weights), 256), len(weights))
            )
            columns = [
                np.arange(len(blocks)),
                blocks,
                np.full(len(blocks), float(trainer.symbols_seen)),
            ]
            yield pa.record_batch(columns, ["block", "weights", "tokens"])

    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector(col("weights")), col("tokens")), "float32"
    )
    partition_weights = texts.mapInArrow(
        train_partition, "block bigint, weights array<float>, tokens double"
    )
    blocks = (
        partition_weights.groupBy("block")
        .agg(weighted_mean.alias("weights"))
        .toArrow()
        .sort_by("block")
    )
    if not len(blocks):
        return network
    return replace(
        network, weights=blocks["weights"].combine_chunks().flatten().to_numpy()
    )


def _score_batch(
    texts: pa.Array,
    top_tokens: pa.Array,
    top_counts: np.ndarray,
    vocabulary: SymbolVocabulary,
    symbol_counts: np.ndarray,
    network: Network,
) -> pa.StructArray:
    """Compute partial scores from broadcast data only. ``rare`` tokens are scored as unseen and corrected later."""
    log_counts = np.log10(np.append(top_counts, 0) + _SMOOTHING)
    log_symbol_counts = np.log10(symbol_counts)
    symbol_arrays, batches = [], []
    for text_slice in iter_text_slices(texts, _COUNTING_SLICE_BYTES):
        words = tokenise(text_slice)
        token_indices = pc.index_in(words.values, top_tokens).fill_null(-1).to_numpy()
        n_rare = segment_sums(token_indices < 0, words.offsets)
        symbol_arrays.append(vocabulary.spell(words))
        columns = {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - n_rare + (top_counts[0] > 0),
            "log_counts": segment_sums(log_counts[token_indices], words.offsets)
            + log_counts[0],
            "log_masses": segment_sums(
                log_symbol_counts[symbol_arrays[-1]],
                lengths_to_offsets(words.counts + 1),
            ),
            "rare": to_list_array(
                words.values.filter(token_indices < 0), lengths_to_offsets(n_rare)
            ),
        }
        batches.append(pa.record_batch(columns))
    stats = pa.concat_batches(batches)
    log_likelihoods = network.log_likelihoods(
        np.concatenate(symbol_arrays), lengths_to_offsets(stats["n_tokens"].to_numpy())
    )
    log_context = log_likelihoods / math.log(10) - stats["log_masses"].to_numpy()
    return stats.set_column(3, "log_context", pa.array(log_context)).to_struct_array()
