"""Tests for the audit queries and the pipeline on the sample corpus."""

import re

import duckdb
import pytest

import corpus_pipeline
from duebook.duckdb_sql import load_equivalent_sql
from duebook.llm import queries
from duebook.llm.__main__ import main
from duebook.llm.corpus import read_table
from duebook.llm.fingerprints import Fingerprinter
from duebook.sources.scratch import CHECKPOINT_SETTING
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    replace_random_words,
    random_prose,
    table,
    with_clashing_columns,
)
from tests.session_settings import configured


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicate_groups, queries.repeated_passages, queries.benchmark_leaks],
)
def test_query_matches_duckdb_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = query(spark, folder)
        expected = connection.sql(load_equivalent_sql(query))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_predicts_quality_for_held_out_documents(spark, folder):
    scores = queries.quality_scores(spark, folder).where("held_out")
    labelled = scores.join(read_table(spark, folder, "labels"), "doc_id").toPandas()
    assert (labelled.predicted == labelled.quality).groupby(
        labelled.quality
    ).mean().min() > 0.9


def test_predicts_language_for_held_out_documents(spark, folder):
    predictions = queries.document_languages(spark, folder).where("held_out")
    labelled = predictions.join(read_table(spark, folder, "documents"), "doc_id")
    assert labelled.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_mixing_scanning_and_fingerprinting_use_no_python_udfs(spark, folder, capsys):
    queries.source_mixture(spark, folder).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    queries.secret_findings(spark, folder).explain()
    Fingerprinter().fingerprints(read_table(spark, folder, "documents")).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


@pytest.mark.parametrize("audit", ["page_texts", "url_verdicts"])
def test_cli_writes_one_row_per_page(spark, folder, tmp_path, audit):
    main([audit, folder, output_path := str(tmp_path / "result")])
    result = spark.read.parquet(output_path)
    pages = read_table(spark, folder, "pages")
    assert_same_rows(
        result.select("page_id").collect(), pages.select("page_id").collect()
    )


def run_pipeline(spark, input_dir, texts, labels, benchmark_items):
    rows = [(doc_id, text, None) for doc_id, text in texts]
    docs = with_clashing_columns(table(spark, "doc_id text source", rows))
    docs.write.parquet(f"{input_dir}/documents.parquet")
    table(spark, "doc_id quality", labels).write.parquet(f"{input_dir}/labels.parquet")
    table(spark, "item_id text", benchmark_items).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    mixed_df = corpus_pipeline.run(spark, str(input_dir))
    assert mixed_df.dtypes == docs.dtypes
    return mixed_df.select("doc_id", "text").collect()


def test_pipeline_applies_every_stage(spark, tmp_path, rng):
    clean = {n: random_prose(rng, 60) for n in range(60)} | {
        None: random_prose(rng, 60)
    }
    # The low-quality texts, benchmark item and password are synthetic test data.
    low_quality = {
        n: random_prose(rng, 60).replace(" ", " | ") for n in range(100, 120)
    }
    benchmark_item = "Which of these four numbers is the only prime among them all"
    injected = {
        200: clean[0],
        201: replace_random_words(rng, clean[1], 1),
        202: f"{random_prose(rng, 60)} {benchmark_item}",
        203: f"{random_prose(rng, 60)} password=hunter2hunter2",
    }
    texts = [
        *(clean | low_quality | injected).items(),
        (2, clean[2]),
        (300, None),
        (301, ""),
    ]
    labels = [*((n, 1) for n in clean), *((n, 0) for n in low_quality)]
    mix = run_pipeline(spark, tmp_path, texts, labels, [(1, benchmark_item)])
    assert {doc_id: text for doc_id, text in mix if text} == clean | {
        202: injected[202].replace(benchmark_item, "\n"),
        203: injected[203].replace("password=hunter2hunter2", "[REDACTED]"),
    }
    assert sum(len(text.split()) for _, text in mix if text) == pytest.approx(
        1.5 * 63 * 60, abs=35
    )


def test_pipeline_handles_empty_tables_and_keeps_only_final_checkpoint(spark, tmp_path):
    with (
        configured(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        configured(spark, {CHECKPOINT_SETTING: str(tmp_path / "scratch")}),
    ):
        assert run_pipeline(spark, tmp_path, [], [], []) == []
    assert len(list((tmp_path / "scratch").iterdir())) == 1
