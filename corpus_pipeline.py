"""Pipeline from raw documents to packed training sequences: quality filter, toxicity filter, deduplication, packing.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last return
a subset of their input rows with the schema unchanged, regardless of column names. Null text is treated as empty and
therefore fails the quality rules. Duplicate rows get the same result from both filters and are then deduplicated.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from rillgauge.cli import main
from rillgauge.llm.jaccard_join import JaccardJoin
from rillgauge.llm.jobs import (
    TOXICITY_THRESHOLD,
    build_packing_plan,
    load_toxicity_training_labels,
)
from rillgauge.llm.quality_rules import apply_quality_rules
from rillgauge.llm.toxicity import fit_toxicity, score_toxicity
from rillgauge.runtime.scratch import materialise, release, temporary_tables
from rillgauge.sources.tables import read_table


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail any quality rule."""
    return apply_quality_rules(_nest_input_columns(docs)).filter("kept").select("doc.*")


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on ``docs`` and the labels in ``sf_dir``."""
    model = fit_toxicity(docs, load_toxicity_training_labels(spark, sf_dir))
    return (
        score_toxicity(_nest_input_columns(docs), model)
        .filter(col("score") < TOXICITY_THRESHOLD)
        .select("doc.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest id per cluster."""
    return JaccardJoin(docs, width=5, percent=80).deduplicated()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", keep_well_formed),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables() as register_table:
            result = register_table(materialise(stage(spark, docs, sf_dir)))
        release(docs)
        docs = result
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a ``doc`` struct, so operators cannot overwrite the input columns."""
    return docs.select(struct("*").alias("doc"), "text")


if __name__ == "__main__":
    main(jobs={"pipeline": run})
