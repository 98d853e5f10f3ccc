"""Tests for the corpus jobs and pipeline on sample tables, empty tables and synthetic documents."""

import os
import random
import subprocess
import sys
import textwrap
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillgauge.llm import jobs, jobs_sql
from rillgauge.runtime.scratch import materialise
from rillgauge.sources.tables import read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, write_input_table

TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.quality_rule_verdicts, jobs_sql.QUALITY_RULE_VERDICTS),
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS),
        (jobs.near_duplicate_components, jobs_sql.NEAR_DUPLICATE_COMPONENTS),
    ],
    ids=["quality_rules", "urls", "near_duplicates"],
)
def test_jobs_match_reference_sql(spark, sample_data, job, sql):
    assert_matches_sql(job(spark, sample_data), sample_data, sql)


def test_language_model_has_exact_unigram_baseline_and_outperforms_it_on_held_out_data(
    spark, tiny_data, tmp_path
):
    docs_table = pq.read_table(Path(tiny_data) / "documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs_table["doc_id"].to_pylist()
    ]
    pq.write_table(
        docs_table.append_column("held_out", [held_out]), tmp_path / "documents.parquet"
    )
    scored_df = jobs.language_model_scores(spark, tiny_data)
    assert_matches_sql(scored_df.drop("score"), tmp_path, jobs_sql.UNIGRAM_SCORES)
    assert (
        scored_df.filter("held_out")
        .agg(F.sum("score") - F.sum("base_score"))
        .first()[0]
        > 0
    )


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds"),
    [(jobs.quality_scores, "quality", 2, 4), (jobs.toxicity_scores, "toxic", 0, 5)],
)
def test_classifiers_predict_held_out_labels_without_leakage(
    spark, sample_data, tmp_path, job, label, fold, folds
):
    true_labels = {
        row["doc_id"]: row[label]
        for row in pq.read_table(Path(sample_data) / "labels.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id
        for doc_id in true_labels
        if zlib.crc32(str(doc_id).encode()) % folds == fold
    }
    # Flip the held-out labels to detect leakage: a model trained on them would predict the wrong class.
    flipped_labels = [
        (doc_id, value ^ (doc_id in held_out_ids))
        for doc_id, value in true_labels.items()
    ]
    write_input_table(tmp_path, "labels", f"doc_id bigint, {label} int", flipped_labels)
    (tmp_path / "documents.parquet").symlink_to(Path(sample_data) / "documents.parquet")

    predictions = [
        row
        for row in job(spark, str(tmp_path)).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert {row.doc_id for row in predictions} == held_out_ids
    assert sum(
        row.predicted == true_labels[row.doc_id] for row in predictions
    ) >= 0.95 * len(predictions)


@pytest.mark.parametrize(
    "job", [*(getattr(jobs, name) for name in jobs.__all__), corpus_pipeline.run]
)
def test_empty_tables_produce_empty_results(spark, tmp_path, tokenizer_dir, job):
    for name, schema in TABLE_SCHEMAS.items():
        write_input_table(tmp_path, name, schema, [])
    assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "job", [*(getattr(jobs, name) for name in jobs.__all__), corpus_pipeline.run]
)
def test_jobs_handle_nulls_duplicate_rows_and_conflicting_column_names(
    spark, tmp_path, tokenizer_dir, job
):
    text = generate_text(random.Random(29), 90)
    row_values = {
        "documents": [text],
        "labels": [1, 0],
        "pages": ["http://a.org/", text],
        "embeddings": [[1.0, 2.0]],
    }
    conflicting_schema = "score string, held_out string, kept string, label string, rule string, row map<string, int>"
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            (None,),
            (1,),
            (None, *row_values[name]),
            *[(20, *row_values[name])] * 2,
            (3, *row_values[name]),
        ]
        write_input_table(tmp_path, name, f"{schema}, {conflicting_schema}", rows)
    row_count_overrides = {jobs.nearest_embeddings: 1, corpus_pipeline.run: 1}
    assert len(job(spark, str(tmp_path)).collect()) == row_count_overrides.get(job, 6)


def test_jobs_run_when_workers_cannot_import_the_package(
    tiny_data, tmp_path, tokenizer_dir
):
    script = f"""
        import sys
        sys.path.append({str(Path(corpus_pipeline.__file__).parent)!r})
        from rillgauge.llm import jobs
        from rillgauge.runtime.actions import run_together
        from rillgauge.runtime.session import build_session

        spark = build_session("local[4]", {{"spark.sql.shuffle.partitions": "2"}})
        runs = [lambda job=getattr(jobs, name): job(spark, {tiny_data!r}).collect() for name in jobs.__all__]
        assert all(run_together(spark, *runs))
    """
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", textwrap.dedent(script)]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=environment | {"TMPDIR": str(tmp_path)},
        check=True,
        timeout=600,
    )


def test_pipeline_stages_remove_low_quality_toxic_and_duplicate_documents(
    spark, tmp_path, tokenizer_dir
):
    rng = random.Random(28)
    clean = dict(
        enumerate(generate_text(rng, rng.randint(100, 900)) for _ in range(80))
    ) | {80: generate_text(rng, 40_000)}
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, clean[0].upper(), "buy now " * 90], 100)
    )
    toxic = {200 + n: f"{generate_text(rng, 100)} idiot scum loser" for n in range(12)}
    duplicates = {
        300: clean[1],
        301: clean[2] + " postscript",
        302: "Foreword " + clean[80],
    }
    write_input_table(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        [*(clean | low_quality | toxic | duplicates).items(), (3, clean[3])],
    )
    write_input_table(
        tmp_path,
        "labels",
        TABLE_SCHEMAS["labels"],
        [(0, 1, 0), (200, 1, 1), (None, None, None)],
    )

    docs_df, ids_by_stage = (
        with_conflicting_columns(
            read_table(spark, str(tmp_path), "documents"), "kept", "score"
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_columns, docs_df = docs_df.columns, materialise(
            stage(spark, docs_df, str(tmp_path))
        )
        assert docs_df.columns == input_columns
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage == [
        sorted([*clean, *toxic, *duplicates, 3]),
        sorted([*clean, *duplicates, 3]),
        sorted(clean),
    ]
    assert_extra_columns_preserved(docs_df.filter("kept = 'mine' AND score = 'mine'"))

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(
        row.doc_id for row in packed_df.filter("piece = 0").collect()
    ) == sorted(clean)
