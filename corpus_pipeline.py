"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains ``documents``, ``labels`` and ``benchmark`` as ``<table>.parquet``. Each
stage takes the previous stage's output and preserves its columns, regardless of their names. Text
is never truncated, and empty input produces empty output.

Stages that run Python UDFs reduce the session's Arrow batch size to limit executor memory usage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from duebook.llm import recipe
from duebook.llm.corpus import read_table, use_small_batches
from duebook.llm.decontamination import remove_leaks
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.sources.scratch import WorkingTable, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is treated as empty, and duplicates get the same prediction. If there are no labels,
    all documents are kept.
    """
    use_small_batches(spark)
    return recipe.fit_quality_model(
        docs, read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Identical rows are reduced to one. Otherwise, rows with no words or no id are always kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them.

    Rows are evaluated independently. Rows with null or empty text are kept, and an empty benchmark
    removes nothing.
    """
    use_small_batches(spark)
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No rows are dropped, and null text stays null."""
    return recipe.fit_secret_scanner(docs).redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share.

    A null source is treated as a separate source, and null text has size 0. Duplicate rows get the
    same sampling decision.
    """
    return recipe.plan_mixture(docs).draw(docs, recipe.MIX_BUDGET)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    Each stage's output replaces the previous one in the shared checkpoint folder, so losing an
    executor only reruns tasks from the current stage. A stage's intermediate tables are cleaned up
    as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_table = WorkingTable()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpoint_table.replace(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix, as Parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
