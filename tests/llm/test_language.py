"""Test language identification on synthetic languages, and Viterbi against exhaustive search."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from duebook.llm.language import LanguageModel, viterbi
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    table,
    with_clashing_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ren sto vu".split(),
    "bb": "thé wy ough ix ka zé".split(),
    "cc": "ка ло ми рен".split(),
}


def generate_text(rng, lang, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (lang, generate_text(rng, lang, 100)) for lang in SYLLABLES for _ in range(10)
    ]
    return LanguageModel.fit(
        table(spark, "lang text", [*rows, (None, "ka"), ("aa", None)])
    )


def test_viterbi_finds_optimal_label_sequence():
    rng, penalty = np.random.default_rng(0), 1.5
    lengths = rng.integers(0, 7, 40)
    scores = rng.normal(size=(lengths.sum(), 3))

    def score_path(emissions, labels):
        switches = sum(a != b for a, b in pairwise(labels))
        return (
            sum(row[label] for row, label in zip(emissions, labels, strict=True))
            - penalty * switches
        )

    split_indices = np.cumsum(lengths)[:-1]
    decoded_paths = np.split(viterbi(scores, lengths, penalty), split_indices)
    for emissions, labels in zip(
        np.split(scores, split_indices), decoded_paths, strict=True
    ):
        best_score = max(
            score_path(emissions, path)
            for path in product(range(3), repeat=len(emissions))
        )
        assert score_path(emissions, labels) == pytest.approx(best_score)


def test_segments_mixed_language_text_into_spans(spark, model, rng):
    segment_specs = [("aa", 10), ("bb", 40), ("cc", 1), ("aa", 10)]
    segments = [
        generate_text(rng, lang, num_words) for lang, num_words in segment_specs
    ]
    text = "🧾 " + ". ".join(segments).upper()
    row = model.identify(make_documents(spark, [(1, text)])).first()
    assert [(span.lang, text[span.start : span.end].lower()) for span in row.spans] == [
        (lang, segment)
        for (lang, _), segment in zip(segment_specs, segments, strict=True)
    ]
    assert row.lang == "bb" and 0.6 < row.score < 0.8


def test_high_switch_penalty_keeps_one_language_unless_script_changes(
    spark, model, rng
):
    rows = enumerate(
        f"{generate_text(rng, 'aa', 30)} {generate_text(rng, lang, 2)}"
        for lang in SYLLABLES
    )
    predictions = collect_by_id(
        model.identify(make_documents(spark, rows), switch_penalty=1000)
    )
    assert [len(predictions[n].spans) for n in range(3)] == [1, 1, 2]


def test_labels_edge_case_documents(spark, model, rng):
    long_text = f"{generate_text(rng, 'aa', 10_000)} {generate_text(rng, 'bb', 30_000)}"
    rows = [
        (0, None),
        (1, ""),
        (2, "12 ?! \u0301"),
        (3, "漢字"),
        (4, long_text),
        (None, "кало"),
    ]
    result = model.identify(
        with_clashing_columns(make_documents(spark, [*rows, rows[3]]))
    ).collect()
    predictions = {row.doc_id: row for row in result}
    assert len(result) == 7 and all(0 <= row.score <= 1 for row in result)
    assert [predictions[n][1:] for n in range(3)] == [("und", 0, [])] * 3
    assert predictions[3].lang in SYLLABLES
    assert (predictions[4].lang, predictions[None].lang) == ("bb", "cc")


def test_empty_training_set_yields_undetermined_language(spark):
    model = LanguageModel.fit(table(spark, "lang text", []))
    predictions = model.identify(make_documents(spark, [(1, "ka"), (2, None)]))
    assert {row.lang for row in predictions.collect()} == {"und"}
    assert model.identify(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageModel.fit(
            table(spark, "lang text", [("aa", ""), ("bb", "")]), max_languages=1
        )
