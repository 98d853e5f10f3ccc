"""Toxicity scoring with weak supervision (Ratner et al., "Data programming", 2016).

1. Any available labels are used to learn lexicons that supplement the hand-written labelling functions (``voters``).
2. Every labelling function votes on every document, and a generative label model estimates their accuracies.
3. A linear classifier over words and stems is trained on the label model's posterior probabilities. Only this
   classifier is used for scoring, and it generalises to terms that no labelling function covers.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    length,
    lit,
    rtrim,
    sqrt,
)

from rillgauge.llm.frames import (
    get_consistent_labels,
    hash_sample,
    sample_labelled_docs,
    sanitise_text,
)
from rillgauge.llm.label_model import LabelModel, fit_label_model
from rillgauge.llm.lasso import fit_lasso_logistic, sigmoid
from rillgauge.llm.toxicity_voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    Lexicon,
    TermBatch,
    LabellingFunction,
)
from rillgauge.llm.words import (
    to_list_array,
    map_text_slices,
    lengths_to_offsets,
    iter_text_slices,
)
from rillgauge.operators.lookup import LookupTable
from rillgauge.runtime.scratch import (
    materialise,
    materialise_with_counts,
    release,
    temporary_tables,
)

MAX_LABELLING_FUNCTIONS = 16
"""Excludes lexicons learnt from labels. Bounds the number of vote patterns collected to the driver."""

_LEXICON_PRECISION_TIERS = {
    "sure": (0.9, 1.0),
    "likely": (0.7, 0.9),
    "possible": (0.0, 0.7),
}
_REPEAT_HIT_THRESHOLDS = (2, 3)
_MAX_TERM_COUNT = 3
# Without the ridge penalty, the labelling functions' own terms would explain the labels and no new term be learnt.
_PENALTY, _RIDGE = 0.3, 0.1
# A candidate term's excess of toxic texts over the base rate must exceed both this count and this share of its texts.
_MIN_EXCESS, _MIN_EXCESS_SHARE = 2, 0.25
# Longer texts match more terms by chance, so being below each of these word counts is also a feature.
_LENGTH_THRESHOLDS = (250, 1000, 4000)


@dataclass(frozen=True)
class TermClassifier:
    """Logistic regression on the counts of ``terms`` in a text and on the text's length.

    ``toxic_shares`` holds, for each term, the toxic fraction of the training texts that contain it.
    """

    terms: Sequence[str]
    toxic_shares: Sequence[float]
    intercept: float
    weights: np.ndarray

    @property
    def term_weights(self) -> dict[str, float]:
        """The non-zero weights, keyed by term."""
        return {
            term: float(weight)
            for term, weight in zip(self.terms, self.weights)
            if weight
        }

    def probability(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""

        def score_slice(texts: pa.Array) -> pa.Array:
            rows, feature_ids, values = _extract_sparse_features(texts, self.terms)
            return pa.array(
                sigmoid(
                    self.intercept
                    + np.bincount(rows, self.weights[feature_ids] * values, len(texts))
                )
            )

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return map_text_slices(score_slice, texts)

        return toxicity(text)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with the labelling functions and label model that produced its training labels."""

    voters: Sequence[LabellingFunction]
    label_model: LabelModel
    classifier: TermClassifier

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each labelling function when it fires, or 0.5 if it never fired."""
        toxic_rates = zip(self.voters, self.label_model.accuracies.tolist())
        return {
            voter.name: rate if voter.polarity > 0 else 1 - rate
            for voter, rate in toxic_rates
        }

    @property
    def correlations(self) -> Mapping[tuple[str, str], float]:
        """The correlation of each pair of labelling functions found to be dependent."""
        return {
            (self.voters[i].name, self.voters[j].name): r
            for (i, j), r in self.label_model.correlations.items()
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    max_rows: int = 20_000,
    max_terms: int = 2000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model from ``voters`` and, if given, ``labels.toxic``. Null and conflicting labels are ignored.

    The label model is fitted on the votes for all documents. Lexicons are learnt from at most ``max_rows`` labelled
    documents, deduplicated by id. The classifier is trained on those plus about ``max_rows`` more, deduplicated by
    text, and considers the ``max_terms`` terms most strongly associated with toxicity.
    """
    if len(voters) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"At most {MAX_LABELLING_FUNCTIONS} voters can be given; merge related lexicons."
        )
    if labels is None:
        labels = docs.select("doc_id", lit(0).alias("toxic")).limit(0)
    with temporary_tables():
        label_lookup = LookupTable(get_consistent_labels(labels, "toxic"), ["doc_id"])
        grouped_by_id = sample_labelled_docs(
            docs, label_lookup.table, max_rows, seed
        ).groupBy("doc_id", "label")
        labelled_df = materialise(
            grouped_by_id.agg(F.max("text").alias("text")).select("text", "label")
        )
        supervised_classifier = _fit_classifier(
            labelled_df.withColumn("target", col("label")), max_terms
        )
        voters = (*voters, *_build_learnt_lexicons(supervised_classifier))

        texts_df = docs.select("doc_id", sanitise_text().alias("text"))
        votes_df = label_lookup.attach(
            texts_df.select("doc_id", _vote_bitmask(voters).alias("votes")), "left"
        )
        pattern_counts = votes_df.groupBy("votes", "label").count().toArrow()
        label_model = fit_label_model(
            _unpack_votes(pattern_counts["votes"].to_numpy(), len(voters)),
            pattern_counts["count"].to_numpy(),
            pattern_counts["label"].cast(pa.float64()).to_numpy(),
            np.array([voter.polarity for voter in voters]),
        )

        @arrow_udf("double")
        def posterior(bitmasks: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(_unpack_votes(bitmasks.to_numpy(), len(voters)))
            )

        sample_df = label_lookup.attach(
            hash_sample(texts_df, col("text"), max_rows, seed), "left"
        ).select("text", "label")
        train_df = sample_df.union(labelled_df).withColumn(
            "target", coalesce("label", posterior(_vote_bitmask(voters)))
        )
        return ToxicityModel(
            voters, label_model, _fit_classifier(train_df, max_terms, _RIDGE)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, without a shuffle.

    Terms are counted rather than averaged, so abuse is not diluted in long texts. A null text is scored as an
    empty one, which has no terms. Identical texts get identical scores, and empty input gives an empty result.
    """
    return docs.withColumn("score", model.classifier.probability(sanitise_text()))


def _build_learnt_lexicons(classifier: TermClassifier) -> list[Lexicon]:
    """Build lexicons from the classifier's selected terms: one per precision tier and one per repeat-hit threshold."""
    precisions = {
        term: share
        for term, share, weight in zip(
            classifier.terms, classifier.toxic_shares, classifier.weights
        )
        if weight
    }
    tier_lexicons = [
        Lexicon(
            f"learnt_{name}",
            [term for term, share in precisions.items() if low <= share < high],
        )
        for name, (low, high) in _LEXICON_PRECISION_TIERS.items()
    ]
    return [
        *tier_lexicons,
        *(
            Lexicon(f"learnt_{hits}_hits", list(precisions), hits)
            for hits in _REPEAT_HIT_THRESHOLDS
        ),
    ]


def _vote_bitmask(voters: Sequence[LabellingFunction]) -> Column:
    """Return a bitmask with one bit per labelling function, set if it fires on ``text``."""

    def pack_votes(texts: pa.Array) -> pa.Array:
        batch = TermBatch(texts)
        return pa.array(
            sum(
                voter.fires(batch).astype(np.int64) << bit
                for bit, voter in enumerate(voters)
            )
        )

    @arrow_udf("bigint")
    def votes(texts: pa.Array) -> pa.Array:
        return map_text_slices(pack_votes, texts)

    return votes("text")


def _unpack_votes(bitmasks: np.ndarray, voters: int) -> np.ndarray:
    return (bitmasks[:, None] >> np.arange(voters)) & 1


def _fit_classifier(
    sample_df: DataFrame, max_terms: int, ridge: float = 0.0
) -> TermClassifier:
    """Fit on a bounded sample's ``text`` and ``target``. Only sparse features, not texts, are collected to the driver."""
    deduplicated_df = sample_df.groupBy("text").agg(avg("target").alias("target"))
    examples_df, num_examples, num_toxic = materialise_with_counts(
        deduplicated_df, col("target")
    )
    toxic_shares = _select_predictive_terms(
        examples_df, (num_toxic + 0.5) / (num_examples + 1), max_terms
    )
    terms = list(toxic_shares)

    def featurise_slice(texts: pa.Array) -> pa.Array:
        rows, feature_ids, values = _extract_sparse_features(texts, terms)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        return pa.StructArray.from_arrays(
            [to_list_array(feature_ids, offsets), to_list_array(values, offsets)],
            ["ids", "values"],
        )

    @arrow_udf("ids array<bigint>, values array<bigint>")
    def sparse_features(texts: pa.Array) -> pa.Array:
        return map_text_slices(featurise_slice, texts)

    features_df = examples_df.select(
        "target", sparse_features("text").alias("features")
    )
    table = (
        features_df.groupBy("features.ids", "features.values")
        .agg(avg("target"), count("*"))
        .toArrow()
    )
    release(examples_df)
    ids, values, targets, counts = (column.combine_chunks() for column in table.columns)
    rows, ids, values = (
        ids.value_parent_indices().to_numpy(),
        ids.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    feature_ends = np.cumsum(
        np.bincount(ids, minlength=len(terms) + len(_LENGTH_THRESHOLDS))
    )
    features = [
        (rows[indices], values[indices])
        for indices in np.split(np.argsort(ids, kind="stable"), feature_ends[:-1])
    ]
    # Deduplicate features: a stem identical to a more specific term in the sample would only add false positives.
    first_ids = {}
    for feature_id, (feature_rows, feature_values) in enumerate(features):
        first_ids.setdefault(
            (feature_rows.tobytes(), feature_values.tobytes()), feature_id
        )
    selected_ids = list(first_ids.values())
    weights = np.zeros(len(features))
    intercept, weights[selected_ids] = fit_lasso_logistic(
        [features[feature_id] for feature_id in selected_ids],
        targets.to_numpy(),
        counts.to_numpy(),
        np.full(len(selected_ids), _PENALTY),
        non_negative=True,
        ridge=ridge,
    )
    return TermClassifier(terms, list(toxic_shares.values()), intercept, weights)


def _select_predictive_terms(
    examples_df: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Return terms with a toxic share well above the base rate, ordered by significance and then specificity."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = batch["target"].to_numpy()
            for texts in iter_text_slices(batch["text"]):
                term_batch = TermBatch(texts)
                for terms in term_batch.kinds:
                    encoded = terms.dictionary_encode("encode")
                    vocab_size = max(1, len(encoded.dictionary))
                    pairs = pd.unique(
                        term_batch.words.rows * vocab_size
                        + encoded.indices.to_numpy()[term_batch.words.coded[0]]
                    )
                    toxic_counts = np.bincount(
                        pairs % vocab_size, targets[pairs // vocab_size]
                    ).astype(float)
                    yield pa.record_batch(
                        [
                            encoded.dictionary,
                            np.bincount(pairs % vocab_size),
                            toxic_counts,
                        ],
                        ["term", "n", "toxic"],
                    )
                targets = targets[len(texts) :]

    doc_count = F.sum("n")
    toxic_count = F.sum("toxic")
    term_length = length(rtrim("term", lit("*")))
    ranked_df = (
        examples_df.mapInArrow(count_terms, "term string, n bigint, toxic double")
        .where(isnotnull("term"))
        .groupBy("term")
        .agg(
            ((toxic_count - base_rate * doc_count) / (1 - base_rate)).alias("excess"),
            doc_count.alias("n"),
            toxic_count.alias("toxic"),
        )
        .where(
            (col("excess") > _MIN_EXCESS)
            & (col("excess") > _MIN_EXCESS_SHARE * col("n"))
        )
        .orderBy(
            F.round(col("excess") / sqrt("n"), 6).desc(), term_length.desc(), "term"
        )
    )
    return {
        row.term: row.toxic / (row.n + 1)
        for row in ranked_df.limit(max_terms).collect()
    }


def _extract_sparse_features(
    texts: pa.Array, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of every non-zero feature (COO format), sorted by row."""
    batch = TermBatch(texts)
    num_features = len(terms) + len(_LENGTH_THRESHOLDS)
    word_indices, term_ids = batch.find(pa.array(terms, pa.string()))
    short_rows, threshold_ids = np.nonzero(
        batch.words.counts[:, None] < _LENGTH_THRESHOLDS
    )
    flat_indices = np.concatenate(
        [
            batch.words.rows[word_indices] * num_features + term_ids,
            short_rows * num_features + len(terms) + threshold_ids,
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return (
        flat_indices // num_features,
        flat_indices % num_features,
        np.minimum(counts, _MAX_TERM_COUNT),
    )
