"""Tests that sparse joins avoid shuffling unmatched rows without changing the results."""

import pytest

from duebook.operators import sieve
from duebook.plans.export_comparison import compare_exports
from tests.builders import create_df, invoices, values
from tests.comparison import assert_same_rows
from tests.traffic import traffic, with_incompressible_vendor_names


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_despite_bitmap_collisions(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(sieve, "_WORDS", 1)
    left_df = create_df(
        spark, {"key": "int"}, [(key,) for key in [*range(200), *[5] * 60, None]]
    )
    lookup_rows = [(key, 1) for key in [*range(0, 200, 5), 10, None]]
    lookup_df = create_df(spark, {"key": "int", "value": "int"}, lookup_rows)
    joined_df = sieve.join_sparse(left_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df.collect(), left_df.join(lookup_df, "key", how).collect())


def test_compare_exports_shuffles_only_changed_rows_in_full(
    spark, tmp_path, as_if_large
):
    invoices_df = invoices(spark, {"status": "Blocked"}, *[{}] * 199)
    old_df = with_incompressible_vendor_names(invoices_df, tmp_path / "old", 8000)
    with traffic(spark) as metrics:
        differences = values(
            compare_exports(old_df, old_df.replace("Blocked", "Open", "status"))
        )
    assert differences == [("I0", "changed", 1, 1, "status", 0)]
    assert 0 < metrics["shuffled"] < 200 * 8000 / 4
