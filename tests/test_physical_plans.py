"""Tests for physical plan properties that affect cluster performance but not query results."""

import re

import pytest

from duebook.catalog import QUERIES

ROW_LEVEL_QUERIES = (
    "clean_dates fx_conversion payment_timing overdue_aging discount_outcome po_match"
)


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name):
        QUERIES[name](spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def list_operators(plan):
    """Return the plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ROW_LEVEL_QUERIES.split())
def test_row_level_queries_only_scan_and_project(plan_of, name):
    assert set(list_operators(plan_of(name))) <= {"Scan", "ColumnarToRow", "Project"}


def test_enrichment_scans_and_shuffles_once(plan_of):
    operators = list_operators(plan_of("enrich_invoices"))
    assert [op for op in operators if op in ("Scan", "Exchange")] == [
        "Scan",
        "Exchange",
    ]


def test_reports_prune_columns_and_aggregate_before_shuffle(plan_of):
    plan = plan_of("days_to_pay_by_expense")
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    assert columns == ["posting_date", "payment_date", "expense_type", "status"]
    assert "EqualTo(status,Paid)" in plan
    assert list_operators(plan).index("HashAggregate") < list_operators(plan).index(
        "Exchange"
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("missed_discount_by_vendor", "GreaterThan(discount_amount,0.00)"),
        ("overdue_by_cost_center", "Not(EqualNullSafe(status,Voided))"),
        ("overdue_exposure", "Not(EqualNullSafe(status,Voided))"),
    ],
)
def test_flag_predicates_are_pushed_down_to_scan(plan_of, name, condition):
    assert condition in re.search(r"PushedFilters: .*", plan_of(name))[0]


@pytest.mark.parametrize("name", ["exception_worklist", "aging_migration"])
def test_window_group_limits_apply_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize("name", ["near_duplicate_references", "similar_vendor_names"])
def test_signature_joins_use_sort_merge_instead_of_broadcast(plan_of, name):
    assert re.search(r"SortMergeJoin\nLeft keys \[\d+\]: \[signature", plan_of(name))


@pytest.mark.parametrize(
    "name", ["invoice_hold_risk", "expense_type_suggestion", "fx_revaluation"]
)
def test_global_aggregates_are_added_without_cross_join(plan_of, name):
    assert not {"BroadcastNestedLoopJoin", "CartesianProduct"} & set(
        list_operators(plan_of(name))
    )
