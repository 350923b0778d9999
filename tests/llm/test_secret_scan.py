"""Tests for secret scanning against Python regular expressions. All credentials are fake."""

import random
import re
import string
from dataclasses import replace

import pytest

from duebook.llm.secret_scan import SecretScanner, bootstrap_samples
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    random_prose,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
IDENTIFIERS = """
    getUserAccountBalance MAX_RETRY_ATTEMPTS_PER_HOST read_invoice_export_2024 internationalization
    docs/getting-started/install AbstractBeanFactory 4111111111111111 UNCHARACTERISTICALLY
""".split()


@pytest.fixture(scope="module")
def scanner(spark):
    rng = random.Random(0)
    rows = [(n, random_prose(rng, 200)) for n in range(50)] + [
        (None, "ka lo"),
        (50, None),
    ]
    return SecretScanner.fit(bootstrap_samples(make_documents(spark, rows)))


def find_expected_spans(text):
    matches = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 8
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 16],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 32],
    ]
    ranked = sorted(
        (m.start(), rank, m.end()) for rank, hits in enumerate(matches) for m in hits
    )
    return [
        (("assign", "access", "hex")[rank], start, end) for start, rank, end in ranked
    ]


def test_known_format_spans_match_reference_regexes(spark, scanner, rng):
    fragments = [
        "token",
        "SECRET",
        "Api_Key",
        ": ",
        "=",
        '"',
        " ",
        "\n",
        "é🧾",
        "AKIA",
        "X7" * 6,
    ]
    fragments += ["0123abcd", "9f" * 16, "7" * 31, "passwd='"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    result = collect_by_id(scanner.scan(make_documents(spark, enumerate(texts))))
    for n, text in enumerate(texts):
        assert [
            span for span in result[n].spans if span.kind != "random"
        ] == find_expected_spans(text)


def test_models_distinguish_unseen_keys_from_identifiers(spark, scanner, rng):
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    )
    keys = ["".join(rng.choices(alphabets[n % 2], k=32)) for n in range(200)]
    text = " ".join([*IDENTIFIERS, *keys])
    spans = scanner.scan(make_documents(spark, [(1, text)])).first().spans
    flagged = {text[span.start : span.end] for span in spans}
    assert flagged <= set(keys) and len(flagged) >= 0.95 * len(keys)


@pytest.mark.parametrize("min_length", [8, 24, 25, 64])
def test_min_length_does_not_affect_known_formats(spark, scanner, min_length):
    tokens = ["q8Zr4Tn0", "q8Zr4Tn0Vx7Lk2Pw9Bd5Hs1J"]
    known_formats = ["AKIA" + "X7" * 6, "9f" * 16, "token:'1234.678"]
    text = "é".join([*tokens, *known_formats])
    low_threshold_scanner = replace(scanner, min_length=min_length, threshold=-1000)
    spans = low_threshold_scanner.scan(make_documents(spark, [(1, text)])).first().spans
    assert [span for span in spans if span.kind != "random"] == find_expected_spans(
        text
    )
    scored_tokens = [token for token in tokens if len(token) >= min_length]
    assert [text[span.start : span.end] for span in spans] == [
        *scored_tokens,
        *known_formats,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, scanner):
    key = "0f" * 20
    cases = {
        f'\ufeff🧾 token = "{key}" é {key}': '\ufeff🧾 [REDACTED]" é [REDACTED]',
        "use q8Zr4Tn0Vx7Lk2Pw9Bd5Hs1J\ufeff now": "use [REDACTED]\ufeff now",
        f"é {key}" * 20_000: "é [REDACTED]" * 20_000,
        "token: short": "token: short",
        "": "",
        None: None,
    }
    docs = make_documents(spark, [(None, text) for text in cases] * 2)
    docs = with_clashing_columns(
        docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    result = scanner.redact(docs)
    assert result.dtypes == docs.dtypes
    expected = [(text, None if text is None else len(text)) for text in cases.values()]
    assert_same_rows(result.select("text", "n_chars").collect(), expected * 2)


def test_scanner_without_training_samples_detects_only_known_formats(spark):
    empty_df = make_documents(spark, [])
    scanner = SecretScanner.fit(bootstrap_samples(empty_df))
    assert scanner.scan(empty_df).isEmpty()
    rows = [(1, "q8Zr4Tn0Vx7Lk2Pw9Bd5Hs1J password=12345678"), (2, None)]
    result = collect_by_id(scanner.scan(make_documents(spark, rows)))
    assert (result[1].spans, result[2].spans) == ([("assign", 25, 42)], [])
