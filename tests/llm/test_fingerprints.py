"""Test fingerprint similarity estimates against the exact Jaccard similarity."""

import numpy as np
import pytest

from duebook.llm.fingerprints import Fingerprinter, as_hex
from tests.llm.corpora import make_documents, random_prose, table, with_clashing_columns


def estimate_similarities(spark, fingerprinter, pairs):
    fingerprints = table(spark, "ours theirs", pairs).selectExpr(
        *(f"{fingerprinter.fingerprint(name)} AS {name}" for name in ("ours", "theirs"))
    )
    return np.ravel(
        fingerprints.selectExpr(fingerprinter.likeness("ours", "theirs")).collect()
    )


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("shingles", [4, 40, 600])
def test_estimates_are_unbiased_regardless_of_bin_occupancy(spark, rng, bits, shingles):
    word_lists = [random_prose(rng, shingles * 3 // 2 + 4).split() for _ in range(150)]
    overlapping_pairs = [
        (" ".join(w[: shingles + 4]), " ".join(w[shingles // 2 :])) for w in word_lists
    ]
    similarities = estimate_similarities(
        spark, Fingerprinter(bits=bits), overlapping_pairs
    )
    assert similarities.mean() == pytest.approx(1 / 3, abs=0.025)
    assert similarities.std() < (0.11 if bits == 1 else 0.06)


def test_similarity_is_one_for_equal_texts_and_near_zero_for_unrelated_texts(
    spark, rng
):
    long_text = random_prose(rng, 100_000)
    equal_pairs = [
        (None, ""),
        ("", " \n"),
        ("Ka  DÉ", "ka\tdé"),
        (long_text, long_text),
    ]
    unrelated_pairs = [("", "ka"), *((f"a{n}", f"b{n}") for n in range(300))]
    prefix_pair = (long_text, f"{long_text} {random_prose(rng, 100_000)}")
    similarities = estimate_similarities(
        spark, Fingerprinter(), [*equal_pairs, *unrelated_pairs, prefix_pair]
    )
    assert similarities[:4].tolist() == [1] * 4
    assert 0 <= similarities[4:-1].min() and similarities[4:-1].max() < 0.06
    assert similarities[-1] == pytest.approx(0.5, abs=0.15)


def test_returns_packed_fingerprint_per_row(spark):
    fingerprinter = Fingerprinter(bins=64, bits=2)
    docs = with_clashing_columns(
        make_documents(spark, [(1, "ka"), (1, "ka"), (None, None)])
    )
    hex_values = np.ravel(
        fingerprinter.fingerprints(docs).selectExpr(as_hex("fingerprint")).collect()
    )
    assert [len(value) for value in hex_values] == [32] * 3 and len(
        set(hex_values)
    ) == 2
    assert fingerprinter.fingerprints(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="powers of two"):
        Fingerprinter(bins=100)
