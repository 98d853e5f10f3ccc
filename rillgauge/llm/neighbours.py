"""Approximate nearest neighbour search by inner product, using binary quantisation (RaBitQ: Gao and Long, 2024).

Each vector is centred, randomly rotated and quantised to one sign bit per coordinate. These bits and two correction
factors give an unbiased estimate of any inner product, along with an error bound. A vector is rescored exactly only
if that bound shows it could be among the nearest neighbours.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from rillgauge.llm.words import to_binary_array, get_bytes_and_offsets
from rillgauge.runtime.scratch import materialise, materialise_with_counts

_QUERY_BITS = 4
# Maximum number of elements in an intermediate search matrix; small enough to fit in the CPU cache.
_TABLE_CELLS = 1 << 16
_MAX_BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class BitIndex:
    """Valid vectors with their ``code``, ``scale`` and ``error``, plus the centroid and rotation for querying them."""

    rows: DataFrame
    size: int
    centroid: np.ndarray
    rotation: np.ndarray


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one double-precision ``embedding`` per ``vec_id``, deduplicating by keeping the greatest.

    Drops rows whose id is null, or whose vector is null, all zeros or contains a null or non-finite component.
    """
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return (
        vectors.select(col("vec_id").cast("bigint"), "embedding")
        .filter(
            isnotnull("vec_id")
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").cast("array<double>").alias("embedding"))
    )


def build_index(vectors: DataFrame, min_bits: int = 128, seed: int = 0) -> BitIndex:
    """Quantise and index the rows returned by :func:`get_valid_vectors`. Shorter vectors are zero-padded.

    Each code has one bit per dimension and at least ``min_bits`` bits, rounded up to a multiple of 64. The estimation
    error is inversely proportional to the square root of the code length.
    """
    valid_vectors, n_vectors = materialise_with_counts(get_valid_vectors(vectors))
    dimension_means = (
        valid_vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .agg(F.sum(col("col") / max(n_vectors, 1)))
        .collect()
    )
    centroid = np.array([mean for _, mean in sorted(dimension_means)] or [0.0])
    n_bits = 64 * math.ceil(max(min_bits, len(centroid)) / 64)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, len(centroid)))
    )[0].T

    @arrow_udf("code binary, scale double, error double")
    def encode(embeddings: pa.Array) -> pa.Array:
        codes, scale, error = quantise_to_bits(
            (_embeddings_to_matrix(embeddings, len(centroid)) - centroid) @ rotation
        )
        packed_codes = to_binary_array(codes, np.arange(len(codes) + 1) * (n_bits // 8))
        return pa.StructArray.from_arrays(
            [packed_codes, scale, error], ["code", "scale", "error"]
        )

    encoded = valid_vectors.withColumn("encoded", encode("embedding")).select(
        "vec_id", "embedding", "encoded.*"
    )
    return BitIndex(materialise(encoded), n_vectors, centroid, rotation)


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int = 10,
    deviations: float = 2.5,
    block_vectors: int = 16_384,
    block_queries: int = 65_536,
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each valid query (see :func:`get_valid_vectors`).

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact double-precision inner product. Ties
    go to the smaller id, and self-matches are excluded. If there are fewer than ``k`` candidates, all are returned.
    An empty index or query set returns an empty result. The error bound is ``deviations`` standard deviations: at 2.5,
    the probability of missing a true neighbour is under 1%.

    Vectors and queries are hash-partitioned by id into blocks of about the given row counts, capped at about 32 MiB,
    and a task holds one block of each. Neither side is broadcast or collected, and duplicate vectors cannot cause skew.
    """
    valid_queries, n_queries = materialise_with_counts(get_valid_vectors(queries))
    centroid = index.centroid
    rotation = index.rotation
    block_counts = {
        "vector_block": compute_num_blocks(index.size, len(centroid), block_vectors),
        "query_block": compute_num_blocks(n_queries, len(centroid), block_queries),
    }

    def group_by_block_pair(df: DataFrame, hash_col: str, replicate_col: str):
        bucketed = df.withColumn(
            hash_col, pmod(xxhash64("vec_id"), lit(block_counts[hash_col]))
        )
        replicated = bucketed.withColumn(
            replicate_col,
            explode(
                sequence(lit(0).cast("bigint"), lit(block_counts[replicate_col] - 1))
            ),
        )
        # Fix the partition count because a block pair takes far more compute than its size in bytes suggests.
        return replicated.repartition(
            2 * math.prod(block_counts.values()), *block_counts
        ).groupBy(*block_counts)

    def search_block_pair(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        batches = (
            _search_block(vector_block, query_block, centroid, rotation, k, deviations)
            if len(vector_block)
            else ()
        )
        return pa.Table.from_batches(
            batches,
            pa.schema({"query_id": "int64", "vec_id": "int64", "score": "double"}),
        )

    candidates = (
        group_by_block_pair(index.rows, "vector_block", "query_block")
        .cogroup(group_by_block_pair(valid_queries, "query_block", "vector_block"))
        .applyInArrow(search_block_pair, "query_id bigint, vec_id bigint, score double")
    )
    return candidates.select(
        "query_id", _rank_by_score().alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def compute_recall(
    index: BitIndex, queries: DataFrame, results: DataFrame, k: int = 10
) -> float:
    """Compute recall@k of ``results`` against an exact brute-force search."""
    ground_truth, n_true_neighbours = materialise_with_counts(
        search(index, queries, k, deviations=math.inf)
    )
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count()
        / n_true_neighbours
        if n_true_neighbours
        else 1.0
    )


def compute_num_blocks(n_vectors: int, n_dimensions: int, max_rows: int) -> int:
    """Return the number of blocks needed to keep the average block within ``max_rows`` and ``_MAX_BLOCK_BYTES``."""
    return max(
        1,
        math.ceil(n_vectors / max_rows),
        math.ceil(8 * n_vectors * n_dimensions / _MAX_BLOCK_BYTES),
    )


def quantise_to_bits(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed sign bits and two correction factors for each row.

    ``scale * dot(signs, query)`` estimates the inner product of the row with the query.
    ``error * norm(query)`` is the standard deviation of that estimate.
    """
    n_bits = rotated.shape[1]
    squared_norms = np.square(rotated).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scale = np.divide(
        squared_norms, l1_norms, out=np.zeros_like(squared_norms), where=l1_norms > 0
    )
    error = np.sqrt(np.maximum(n_bits * scale**2 - squared_norms, 0) / (n_bits - 1))
    return _pack_bits(rotated > 0), scale, error


def estimate_sign_products(
    codes: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the inner product of each rotated query with each code's sign vector.

    Also returns the standard deviation of the quantisation error for each query. Queries are quantised to 16 uniform
    levels, making each a weighted sum of four sign vectors. The inner product of two sign vectors is computed from
    their Hamming distance.
    """
    n_bits = queries.shape[1]
    max_level = (1 << _QUERY_BITS) - 1
    query_scale = np.maximum(
        np.abs(queries).max(axis=1, keepdims=True) / max_level, np.finfo(float).tiny
    )
    levels = np.rint((queries / query_scale + max_level) / 2).astype(np.uint8)
    distances = np.zeros((len(queries), len(codes)), np.int32)
    for bit_plane in reversed(range(_QUERY_BITS)):
        distances *= 2
        for query_word, code_word in zip(
            _pack_bits((levels >> bit_plane) & 1).T, codes.T
        ):
            distances += np.bitwise_count(query_word[:, None] ^ code_word)
    return query_scale * (max_level * n_bits - 2 * distances), query_scale[
        :, 0
    ] * math.sqrt(n_bits / 3)


def _search_block(
    vector_block: pa.Table,
    query_block: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    k: int,
    deviations: float,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` neighbours within ``vector_block`` for each query."""
    ids, scale, error = (
        vector_block[name].to_numpy() for name in ("vec_id", "scale", "error")
    )
    codes = np.asfortranarray(
        get_bytes_and_offsets(vector_block["code"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(ids), -1)
    )
    embeddings = _embeddings_to_matrix(
        vector_block["embedding"].combine_chunks(), len(centroid)
    )
    for batch in query_block.to_batches(max(1, _TABLE_CELLS // len(ids))):
        queries = _embeddings_to_matrix(batch["embedding"], len(centroid))
        products, quantisation_stds = estimate_sign_products(codes, queries @ rotation)
        all_estimates = products * scale + (queries @ centroid)[:, None]
        for query_id, query, estimates, quantisation_std in zip(
            batch["vec_id"].to_pylist(), queries, all_estimates, quantisation_stds
        ):
            is_candidate = ids != query_id
            if len(ids) > 2 * k and math.isfinite(deviations):
                # Rescore the top 2k estimates exactly and use the k-th best score as the pruning threshold.
                shortlist = np.argpartition(
                    np.where(is_candidate, estimates, -np.inf), -2 * k
                )[-2 * k :]
                threshold = np.sort(embeddings[shortlist] @ query)[-k]
                error_bounds = deviations * np.sqrt(
                    error**2 * (query @ query) + (scale * quantisation_std) ** 2
                )
                may_reach_threshold = ~(
                    estimates + error_bounds < threshold - 1e-9 * abs(threshold)
                )
                is_candidate &= may_reach_threshold | (
                    estimates >= estimates[shortlist].min()
                )
            candidate_ids = ids[is_candidate]
            scores = (embeddings[is_candidate] * query).sum(axis=1)
            top_k = np.lexsort((candidate_ids, -scores))[:k]
            columns = [
                np.full(len(top_k), query_id),
                candidate_ids[top_k],
                scores[top_k],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _rank_by_score() -> Column:
    return row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)


def _embeddings_to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Stack embeddings, zero-padded or truncated to ``width``. Truncated components would only multiply zeros."""
    lengths = np.diff(embeddings.offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :width]
