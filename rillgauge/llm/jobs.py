"""Jobs that run each corpus operator with production settings on a full table from a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, expr, lit, when

from rillgauge.llm.frames import in_fold, sanitise_text
from rillgauge.llm.html_extraction import extract_main_text
from rillgauge.llm.jaccard_join import JaccardJoin
from rillgauge.llm.language_model import fit_language_model, score_documents
from rillgauge.llm.neighbours import build_index, search
from rillgauge.llm.packing import tokenise_and_chunk, pack_chunks
from rillgauge.llm.piece_encoding import PieceVocabulary, decode_pieces, encode_pieces
from rillgauge.llm.quality_classifier import fit_rule_ensemble, score_quality
from rillgauge.llm.quality_rules import apply_quality_rules
from rillgauge.llm.toxicity import fit_toxicity, score_toxicity
from rillgauge.llm.url_filters import (
    ALLOW,
    BLOCK,
    filter_urls,
    build_site_rules,
    build_blocklist_rules,
)
from rillgauge.sources.tables import read_table

__all__ = [
    "quality_rule_verdicts",
    "dropout_encodings",
    "page_articles",
    "quality_scores",
    "toxicity_scores",
    "language_model_scores",
    "nearest_embeddings",
    "url_verdicts",
    "near_duplicate_components",
    "packed_documents",
]

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
_TOXICITY_FOLD = (0, 5)

# Site-specific allow and block rules. These take precedence over the generic blocklist patterns.
SITE_POLICY = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic text statistics for each document and whether it passes the quality rules.

    ``base_failed`` flags the baseline failures: fewer than 50 words, or more than half the words in repeated phrases.
    """
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=metric_cols
    )
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return results.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def dropout_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Encode each document to SentencePiece ``ids`` with 10% BPE-dropout and check that decoding round-trips."""
    vocabulary = PieceVocabulary.load(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), vocabulary, dropout=0.1, seed=seed
    )
    return decode_pieces(encoded, vocabulary).select(
        "doc_id",
        "ids",
        array_size("ids").cast("bigint").alias("n_pieces"),
        (col("decoded") == sanitise_text()).alias("round_trip"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. 25% of labels are ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_rule_ensemble(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. 20% of labels are ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, load_toxicity_training_labels(spark, data_dir))
    return _select_predictions(
        score_toxicity(docs, model), in_fold(*_TOXICITY_FOLD), TOXICITY_THRESHOLD
    )


def load_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels for toxicity models, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(*_TOXICITY_FOLD))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on all but the ``held_out`` 20%."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(1, 5).alias("held_out")
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored = score_documents(docs, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each embedding with an id divisible by 20, except itself."""
    index = build_index(read_table(spark, data_dir, "embeddings"))
    return search(index, index.rows.filter("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by its ``SITE_POLICY`` ``rule``, falling back to the generic blocklist."""
    rules = build_site_rules(spark, SITE_POLICY).union(build_blocklist_rules(spark))
    results = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    site_rule = when(col("rule").isin([site for _, site in SITE_POLICY]), col("rule"))
    return results.select("page_id", "host", "path", site_rule.alias("rule"), "verdict")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component of near-duplicates (Jaccard >= 90% on three-word shingles)."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=3, percent=90
    ).components()


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in a ``SEQUENCE_LENGTH``-token sequence, with a checksum in place of its ids."""
    chunks = tokenise_and_chunk(
        docs,
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"),
        EOS_TOKEN_ID,
        SEQUENCE_LENGTH,
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
