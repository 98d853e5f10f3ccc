"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Collapse documents with identical shingle sets into one node, so exact duplicates never form candidate pairs.
2. Prune sets whose prefix would consist entirely of shingles that appear in no other set, as they cannot match.
3. Order the shingles of the remaining sets by frequency and index them with :mod:`~rillgauge.llm.prefix_signatures`.
4. Compute the exact similarity of candidate pairs that share a signature and pass cheap overlap filters.
"""

import itertools
import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rillgauge.llm.frames import sanitise_text
from rillgauge.llm.prefix_signatures import BITMAP_WORDS, PrefixScheme, parity_bitmap
from rillgauge.llm.shingles import (
    count_exclusive_shingles,
    shingle_set_summary,
    shingle_array,
)
from rillgauge.operators.components import connected_components
from rillgauge.operators.lookup import LookupTable
from rillgauge.runtime.scratch import materialise, materialise_with_counts, release

# A signature bucket with at most this many sets outside its largest component does not justify a pivot iteration.
_SMALL_BUCKET_MAX_SETS = 8
# Pairwise comparisons within a signature bucket are split into square tiles of about this many sets per side.
_TILE_SETS = 1024
# Shingle and signature tables are about as large as the other side of the join, so broadcasts only help when small.
_MAX_BROADCAST_BYTES = 4 << 20
_SET_ID_COLUMNS = ["key", "check"]


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words yields one shingle.
    Null or blank text has an empty set and never matches. Shingles are compared by their 64-bit hashes. Every row is
    treated as a document, even if its id is null or duplicated, and other columns are ignored. Empty input returns
    empty results. ``class_limits`` are the frequency thresholds above which shingle pairs and triples are indexed
    instead of single shingles; they affect performance only, not the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        class_limits: tuple[int, ...] = (16, 4096),
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be at least 1, and percent between 1 and 100.")
        self._docs, self._percent = docs, percent
        texts = docs.select(_row_identity().alias("row"), sanitise_text().alias("text"))
        summaries = texts.select(
            "row", shingle_set_summary(col("text"), width).alias("set")
        ).select("row", "set.*")
        self._members, _, n_shingles = materialise_with_counts(summaries, col("size"))
        self._nodes = materialise(
            self._linkable_sets(count_exclusive_shingles(texts, width, n_shingles))
        )

        node_texts = (
            LookupTable(self._nodes.select("row", "node"), ["row"])
            .attach(texts)
            .dropDuplicates(["node"])
        )
        shingle_sets = materialise(
            node_texts.select("node", shingle_array(col("text"), width).alias("tokens"))
        )
        self._sets = _build_signature_index(
            shingle_sets, PrefixScheme(percent, class_limits)
        )
        release(shingle_sets)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same non-empty set) per row."""
        return self._grouped(
            self._members.withColumn("component", lit(0)), "class_id"
        ).drop("row", "group", "rows")

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once, as ``class_a``, ``class_b`` and ``similarity``.

        The output is quadratic in the size of a near-duplicate cluster. :meth:`components` avoids listing all pairs.
        """
        edges = self._verified(
            self._remaining_pairs(_find_unresolved_entries(self._entries())[0])
        )
        class_ids = LookupTable(self._nodes.select("node", "class_id"), ["node"])
        for side in ("a", "b"):
            edges = class_ids.attach(
                edges.withColumn("node", col(side)["node"])
            ).withColumn(side, col("class_id"))
            edges = edges.drop("node", "class_id")
        return edges.select(
            least("a", "b").alias("class_a"),
            greatest("a", "b").alias("class_b"),
            "similarity",
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) per row."""
        return self._component_members().drop("row", "group", "rows")

    def deduplicated(self) -> DataFrame:
        """Deduplicate the documents, keeping all columns of the row with the smallest id in each component."""
        duplicates = self._component_members().filter("rows > 1")
        has_min_id = col("doc_id").eqNullSafe(col("component_id"))
        keep_flags = LookupTable(
            duplicates.select("row", "group", has_min_id.alias("stays")).distinct(),
            ["row"],
        )
        flagged = keep_flags.attach(
            self._docs.select(struct("*").alias("doc"), _row_identity().alias("row")),
            "left",
        )
        # Break ties on the smallest id last, so that only one text per component is shuffled.
        canonical_docs = (
            flagged.filter("stays")
            .groupBy("group")
            .agg(min_by("doc", "row").alias("doc"))
        )
        return (
            flagged.filter(isnull("stays"))
            .select("doc.*")
            .union(canonical_docs.select("doc.*"))
        )

    def _linkable_sets(self, exclusive_counts: DataFrame) -> DataFrame:
        """Assign a ``node`` id to each distinct set that has enough shared shingles to reach the threshold."""
        grouped = self._members.filter("size > 0").groupBy(*_SET_ID_COLUMNS, "size")
        distinct_sets = grouped.agg(
            F.min("row").alias("row"), F.min("row.doc_id").alias("class_id")
        )
        # If two sets collide on the first half of their digest, their counts are conflated and unsafe to prune on.
        n_exclusive = when(count("*").over(Window.partitionBy("key")) == 1, col("own"))
        return (
            distinct_sets.join(exclusive_counts, "key", "left")
            .withColumn("shared", col("size") - zeroifnull(n_exclusive))
            .filter(100 * col("shared") >= self._percent * col("size"))
            .select(
                *_SET_ID_COLUMNS,
                "row",
                "class_id",
                monotonically_increasing_id().alias("node"),
            )
        )

    def _entries(self) -> DataFrame:
        return self._sets.select(
            inline("signatures"), "node", "size", col("node").alias("component")
        )

    def _component_members(self) -> DataFrame:
        labels = LookupTable(
            self._connect().select(*_SET_ID_COLUMNS, "component"), _SET_ID_COLUMNS
        )
        members = labels.attach(self._members, "left")
        unmatched_set_ids = {
            name: when(isnull("component"), col(name)) for name in _SET_ID_COLUMNS
        }
        return self._grouped(members.withColumns(unmatched_set_ids), "component_id")

    @staticmethod
    def _grouped(members: DataFrame, id_col: str) -> DataFrame:
        """Group rows by set and component, and add each group's row count and its smallest id as ``id_col``."""
        members = members.select(
            "row",
            "row.doc_id",
            "size",
            struct(*_SET_ID_COLUMNS, "component").alias("group"),
        )
        groups = (
            members.filter("size > 0")
            .groupBy("group")
            .agg(F.min("doc_id").alias(id_col), count("*").alias("rows"))
        )
        joined = LookupTable(groups.filter("rows > 1"), ["group"], tally="rows").attach(
            members.filter("size > 0"), "left"
        )
        return joined.unionByName(
            members.filter("size = 0"), allowMissingColumns=True
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce(id_col, "doc_id").alias(id_col),
            "row",
            "group",
            "rows",
        )

    def _connect(self) -> DataFrame:
        """Label each node with its ``component``, skipping comparisons between sets that are already connected.

        As long as each iteration more than halves the remaining work, sets in large signature buckets are compared
        with only two pivots, which merges a near-duplicate cluster in linear time. The final iteration checks every
        candidate pair that still spans two components.
        """
        nodes, entries, prev_n_pairs = (
            self._nodes.withColumn("component", col("node")),
            self._entries(),
            math.inf,
        )
        for seed in itertools.count():
            entries, n_pairs = _find_unresolved_entries(entries, seed)
            is_last = not 0 < n_pairs < prev_n_pairs / 2
            pairs = (
                self._remaining_pairs(entries)
                if is_last
                else self._pivot_pairs(entries)
            )
            edges = self._verified(pairs).select(
                col("a.component").alias("a"), col("b.component").alias("b")
            )
            merges = LookupTable(
                connected_components(edges).toDF("component", "merged"), ["component"]
            )
            nodes, entries = (
                merges.attach(df, "left")
                .withColumn("component", coalesce("merged", "component"))
                .drop("merged")
                for df in (nodes, entries)
            )
            if is_last:
                return nodes
            prev_n_pairs = n_pairs

    def _pivot_pairs(self, entries: DataFrame) -> DataFrame:
        pairs = entries.select(
            _join_side_struct().alias("a"), explode("pivots").alias("b")
        )
        return pairs.filter(
            (col("a.component") != col("b.component")) & self._within_reach()
        )

    def _remaining_pairs(self, entries: DataFrame) -> DataFrame:
        """Within each signature bucket, pair sets outside the largest component with all sets in other components."""
        bitmaps = LookupTable(self._sets.select("node", "own", "bitmap"), ["node"])
        with_bitmaps = materialise(bitmaps.attach(entries.drop("pivots")))
        n_tiles = {
            "a": ceil(col("outside") / _TILE_SETS),
            "b": ceil(col("sets") / _TILE_SETS),
        }

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return df.select(
                "signature",
                pmod(xxhash64("node"), n_tiles[side]).alias(f"tile_{side}"),
                explode(sequence(lit(0), n_tiles[other_side] - 1)).alias(
                    f"tile_{other_side}"
                ),
                _join_side_struct("largest", "own", "bitmap").alias(side),
            )

        a, b = col("a"), col("b")
        hamming_distance = sum(
            bit_count(a.bitmap[i].bitwiseXOR(b.bitmap[i])) for i in range(BITMAP_WORDS)
        )
        pairs = assign_tiles(
            with_bitmaps.filter("component != largest"), "a", "b"
        ).join(assign_tiles(with_bitmaps, "b", "a"), ["signature", "tile_a", "tile_b"])
        return pairs.filter(
            self._within_reach()
            & (a.component != b.component)
            & ((b.component == b.largest) | (a.node < b.node))
            & self._suffices((a.size + b.size - a.own - b.own - hamming_distance) / 2)
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate the candidate pairs and return those that meet the threshold, with their ``similarity``."""
        a, b = (
            struct(
                *(col(side)[name].alias(name) for name in ("node", "size", "component"))
            )
            for side in "ab"
        )
        grouped = pairs.groupBy(least("a.node", "b.node"), greatest("a.node", "b.node"))
        pairs = materialise(
            grouped.agg(F.min(struct(a.alias("a"), b.alias("b"))).alias("pair")).select(
                "pair.*"
            )
        )
        pair_nodes = LookupTable(
            pairs.select(explode(array("a.node", "b.node")).alias("node")).distinct(),
            ["node"],
        )
        candidate_sets = pair_nodes.attach(
            self._sets.select("node", "tokens"), "left_semi"
        )
        token_lookup = LookupTable(
            candidate_sets, ["node"], max_bytes=_MAX_BROADCAST_BYTES
        )
        # Join side b (the pivots) first, so that their many pairs are shuffled before any shingles are attached.
        for side in ("b", "a"):
            pairs = token_lookup.attach(pairs.withColumn("node", col(side)["node"]))
            pairs = pairs.withColumnRenamed("tokens", f"tokens_{side}").drop("node")
        with_overlap = pairs.select(
            "a",
            "b",
            array_size(array_intersect("tokens_a", "tokens_b")).alias("overlap"),
        )
        overlap = col("overlap").cast("bigint")
        similarity = overlap / (col("a.size") + col("b.size") - overlap)
        return with_overlap.filter(self._suffices(overlap)).select(
            "a", "b", similarity.alias("similarity")
        )

    def _within_reach(self) -> Column:
        return self._suffices(least("a.reach", "b.reach"))

    def _suffices(self, overlap: Column) -> Column:
        return (100 + self._percent) * overlap >= self._percent * (
            col("a.size") + col("b.size")
        )


def _row_identity() -> Column:
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitise_text()).alias("text_hash"),
    )


def _join_side_struct(*extra_cols: str) -> Column:
    return struct("node", "size", "reach", "component", *extra_cols)


def _build_signature_index(shingle_sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Materialise each node's ``size``, shared ``tokens``, exclusive token count (``own``) and ``signatures``."""
    occurrences = shingle_sets.select("node", explode("tokens").alias("token"))
    token_counts = occurrences.groupBy("token").count().filter("count > 1")
    frequencies = LookupTable(
        token_counts, ["token"], tally="count", max_bytes=_MAX_BROADCAST_BYTES
    )
    grouped = frequencies.attach(occurrences).repartition("node").groupBy("node")
    shared_tokens = grouped.agg(collect_list(struct("token", "count")).alias("shared"))

    @arrow_udf(
        "signatures array<struct<signature: bigint, reach: bigint>>, bitmap array<bigint>"
    )
    def signature_udf(sizes: pa.Array, tokens: pa.Array, counts: pa.Array) -> pa.Array:
        signatures, bitmaps = [], []
        for size, row_tokens, row_counts in zip(sizes.to_pylist(), tokens, counts):
            token_hashes = row_tokens.values.to_numpy()
            signatures.append(
                list(
                    scheme.signatures(
                        size, token_hashes, row_counts.values.to_numpy()
                    ).items()
                )
            )
            bitmaps.append(parity_bitmap(token_hashes))
        arrow_type = pa.list_(pa.struct({"signature": pa.int64(), "reach": pa.int64()}))
        return pa.StructArray.from_arrays(
            [pa.array(signatures, arrow_type), pa.array(bitmaps)],
            ["signatures", "bitmap"],
        )

    with_size = shared_tokens.join(
        shingle_sets.select("node", array_size("tokens").cast("bigint").alias("size")),
        "node",
    )
    tokens = col("shared.token")
    with_signatures = with_size.withColumns(
        {"tokens": tokens, "signed": signature_udf("size", tokens, "shared.count")}
    )
    n_exclusive = col("size") - array_size("tokens")
    index = materialise(
        with_signatures.select(
            "node", "size", "tokens", n_exclusive.alias("own"), "signed.*"
        )
    )
    release(frequencies.table)
    return index


def _find_unresolved_entries(
    entries: DataFrame, seed: int = 0
) -> tuple[DataFrame, int]:
    """Return the entries of signature buckets that span multiple components, and the pairs left in large buckets.

    The second value is a count. Each entry is annotated with its bucket's size (``sets``), its ``largest`` component,
    the number of sets ``outside`` that component, and two ``pivots``: the set with the fewest rare shingles, which
    tends to be the original document, and a random one.
    """
    entries = entries.select("signature", "node", "size", "reach", "component")
    pivot_key = struct(
        (col("size") - col("reach")).alias("rare"), _join_side_struct().alias("set")
    )
    component_stats = entries.groupBy("signature", "component").agg(
        count("*").alias("n"), F.min(pivot_key).alias("central")
    )
    random_pivot = min_by("central", xxhash64(lit(seed), "component"))
    unresolved_buckets = (
        component_stats.groupBy("signature")
        .agg(
            F.sum("n").alias("sets"),
            (F.sum("n") - F.max("n")).alias("outside"),
            F.max(struct("n", "component"))["component"].alias("largest"),
            array(F.min("central")["set"], random_pivot["set"]).alias("pivots"),
        )
        .filter("outside > 0")
    )
    bucket_lookup = LookupTable(
        unresolved_buckets, ["signature"], tally="sets", max_bytes=_MAX_BROADCAST_BYTES
    )
    large_bucket_pairs = when(
        col("outside") > _SMALL_BUCKET_MAX_SETS, col("outside").cast("double")
    )
    unresolved_entries, _, n_pairs = materialise_with_counts(
        bucket_lookup.attach(entries), large_bucket_pairs
    )
    release(bucket_lookup.table)
    return unresolved_entries, n_pairs
