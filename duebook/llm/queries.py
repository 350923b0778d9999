"""Audit queries that run each corpus operator with its production settings on a folder of tables.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<table>.parquet``. The
queries return one narrow row per input row, with digests in place of texts, so that two runs can be
compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.expressions import null_safe_flag, aliased_columns, is_in
from duebook.llm.corpus import fold_index, read_table
from duebook.llm.decontamination import find_leaks
from duebook.llm.language import LanguageModel
from duebook.llm.main_text import extract_main_text
from duebook.llm.near_duplicates import LshConfig, near_duplicate_components
from duebook.llm.quality import QUALITY_THRESHOLD
from duebook.llm.recipe import (
    MIX_BUDGET,
    QUALITY_HELD_OUT,
    SITE_RULES,
    URL_VOCABULARY,
    fit_quality_model,
    fit_secret_scanner,
    plan_mixture,
)
from duebook.llm.repeated_passages import remove_repeated_passages
from duebook.llm.secret_scan import KNOWN_FORMATS
from duebook.llm.url_filter import classify_urls


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality, holding out 20% from training."""
    docs = read_table(spark, folder, "documents")
    scores = fit_quality_model(docs, read_table(spark, folder, "labels")).score(docs)
    return scores.select(
        "doc_id",
        *aliased_columns(
            held_out=QUALITY_HELD_OUT,
            score="score",
            predicted=f"int(score >= {QUALITY_THRESHOLD}D)",
        ),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicate_components(docs, LshConfig(shingle_words=4))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts and digests after removing 13-word passages seen in earlier documents."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents"), window=13
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        *aliased_columns(kept_sha256="sha2(text, 256)"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in the training mixture and its source's target."""
    allocation = plan_mixture(read_table(spark, folder, "documents")).allocation(
        MIX_BUDGET
    )
    return allocation.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *aliased_columns(taken="size * copies"),
        "source",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans, holding out 25% from training."""
    docs = read_table(spark, folder, "documents")
    held_out = null_safe_flag(f"{fold_index(4)} = 2")
    predictions = LanguageModel.fit(docs.where(f"NOT {held_out}")).identify(docs)
    return predictions.select(
        "doc_id",
        *aliased_columns(
            held_out=held_out,
            lang_pred="lang",
            score="score",
            spans=_format_spans("spans", "lang"),
        ),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select(
        "page_id", "url", "text", *aliased_columns(n_chars="bigint(length(text))")
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts per known format and the spans of all its secrets."""
    docs = read_table(spark, folder, "documents")
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"
        for kind in KNOWN_FORMATS
    }
    known_spans = f"filter(spans, span -> {is_in('span.kind', KNOWN_FORMATS)})"
    digest = f"sha2({_format_spans(known_spans, 'kind')}, 256)"
    findings = fit_secret_scanner(docs).scan(docs)
    return findings.select(
        "doc_id",
        *aliased_columns(
            **count_exprs, base_sha256=digest, spans=_format_spans("spans", "kind")
        ),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination and the benchmark items it matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="n_hit > 0",
        ),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or terms."""
    classified = classify_urls(
        read_table(spark, folder, "pages"), SITE_RULES, URL_VOCABULARY
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        *aliased_columns(terms="array_join(concat(strict_terms, soft_terms), ',')"),
    )


def _format_spans(spans: str, label: str) -> str:
    """Return a SQL expression that formats spans as comma-separated ``label:start:end`` entries."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.{label}, s.start, s.end)), ',')"
