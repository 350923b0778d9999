"""Tests for the quality classifier: optimiser, accuracy on unseen texts and edge cases."""

import random

import numpy as np
import pytest

from duebook.llm import quality
from duebook.llm.quality import QualityModel, dual_coordinate_descent, log_count_ratios
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_prose,
    table,
    with_clashing_columns,
)


def make_low_quality_text(rng, kind):
    """Generate synthetic low-quality text: all caps, a keyword list or one repeated word."""
    words = random_prose(rng, 40).split()
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 40][kind % 3]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        (
            make_low_quality_text(rng, n)
            if n < 60
            else random_prose(rng, rng.randrange(5, 80))
        )
        for n in range(300)
    ]
    labels = table(spark, "doc_id quality", [(n, int(n >= 60)) for n in range(300)])
    return QualityModel.fit(make_documents(spark, enumerate(texts)), labels)


def test_log_count_ratios_favour_class_containing_feature():
    rows = [np.array([0, 2]), np.array([1, 2])]
    ratios = log_count_ratios(rows, np.array([True, False]))
    assert ratios[0] == pytest.approx(-ratios[1]) and ratios[0] > 0
    assert ratios[2] == ratios[3] == 0


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    signs = rng.choice([-1.0, 1.0], 40)
    points = (signs + rng.normal(size=40)).astype(np.float32)

    def objective(weight, bias):
        return (weight**2 + bias**2) / 2 + np.maximum(
            1 - signs * (weight * points + bias), 0
        ).sum()

    features = [np.array([0])] * 40
    weights, bias = dual_coordinate_descent(
        features, lambda row: points[[row]], signs, cost=1
    )
    grid = np.linspace(-3, 3, 121)
    assert objective(weights[0], bias) < 1.02 * min(
        objective(w, b) for w in grid for b in grid
    )


def test_filters_unseen_low_quality_text_and_preserves_columns(spark, model, rng):
    texts = [
        make_low_quality_text(rng, n) if n < 9 else random_prose(rng, 50)
        for n in range(30)
    ]
    docs = with_clashing_columns(make_documents(spark, enumerate(texts)))
    filtered_df = model.keep_good(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(collect_by_id(filtered_df)) == list(range(9, 30))


def test_scores_null_empty_duplicate_and_long_documents(spark, model, rng):
    long_text = random_prose(rng, 300_000)
    rows = [
        (0, None),
        (1, ""),
        (None, "ka lo"),
        (2, "ka lo"),
        (2, "ka lo"),
        (3, long_text),
    ]
    rows.append((4, f"{long_text} {make_low_quality_text(rng, 1)}"))
    scored_rows = model.score(make_documents(spark, rows)).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[None] == scores[2]
    assert scores[4] < scores[3]
    assert model.score(make_documents(spark, [])).isEmpty()


def test_score_defaults_to_one_half_without_valid_labels(spark):
    docs = make_documents(spark, [(1, "ka"), (2, "lo"), (None, "mi")])
    labels = table(
        spark, "doc_id quality", [(1, 0), (1, 1), (2, None), (None, 1), (9, 0)]
    )
    assert {
        row.score for row in QualityModel.fit(docs, labels).score(docs).collect()
    } == {0.5}


@pytest.mark.parametrize(
    ("max_rows", "max_indicators", "size"), [(5, 1000, 5), (50, 7, 3)]
)
def test_training_sample_respects_row_and_indicator_limits(
    spark, max_rows, max_indicators, size
):
    docs = make_documents(spark, [(n, "ka") for n in range(20)] * 2)
    labels = table(spark, "doc_id quality", [(n, 1) for n in range(20)] * 2)
    sample = quality._sample_training_data(docs, labels, max_rows, max_indicators)
    assert [len(row.features) for row in sample.collect()] == [2] * size
