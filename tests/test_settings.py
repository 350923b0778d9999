"""Tests for validating settings, applying them to queries and pinning them to stored tables."""

import inspect
from datetime import date

import pytest

from duebook import Settings
from duebook.catalog import QUERIES
from duebook.controls.data_quality import unknown_currencies
from duebook.plans.enriched_table import EnrichedTable
from duebook.plans.month_end import run_month_end
from duebook.sources.pinned_settings import pin_settings
from tests.builders import changes, invoices, values
from tests.session_settings import configured

CUSTOM_SETTINGS = Settings(date(2024, 2, 10), {"EUR": 2}, "dd.MM.yyyy")
REPORTS_WITH_SETTINGS = [
    name
    for name, query in QUERIES.items()
    if "settings" in inspect.signature(query).parameters
    and query.__module__.split(".")[1] not in ("models", "plans")
]


@pytest.mark.parametrize("rate", [0, -1.0, float("inf"), float("nan")])
def test_exchange_rate_must_be_positive_and_finite(rate):
    with pytest.raises(ValueError, match="EUR"):
        Settings(rates={"USD": 1, "EUR": rate})


def test_all_currencies_are_unknown_when_rates_are_empty(spark):
    df = invoices(spark, {}, {"currency": None})
    assert values(unknown_currencies(df, Settings(rates={}))) == [("USD", 1)]


def test_month_end_handles_year_boundaries_and_leap_years():
    month_ends = [CUSTOM_SETTINGS.month_end(offset) for offset in (-2, 0, 12)]
    assert month_ends == [date(2023, 12, 31), date(2024, 2, 29), date(2025, 2, 28)]


@pytest.mark.parametrize("name", REPORTS_WITH_SETTINGS)
def test_custom_settings_replace_defaults_in_query_plan(spark, data_dir, capsys, name):
    with configured(spark, {"spark.sql.debug.maxToStringFields": "200"}):
        QUERIES[name](spark, str(data_dir / "sf0.001"), CUSTOM_SETTINGS).explain()
    plan = capsys.readouterr().out
    assert not [
        default for default in ("2025-06-30", "1.0721", r"\d{4}") if default in plan
    ]


def test_directory_is_pinned_to_initial_settings(spark, tmp_path):
    pin_settings(spark, str(tmp_path), Settings(rates={"USD": 1, "EUR": 2}))
    pin_settings(spark, str(tmp_path), Settings(rates={"EUR": 2.0, "USD": 1.0}))
    with pytest.raises(ValueError, match="other settings"):
        EnrichedTable(spark, str(tmp_path)).apply(changes(spark))


def test_month_end_run_cannot_resume_with_different_settings(spark, tmp_path):
    args = invoices(spark, {}), str(tmp_path), [date(2025, 6, 30)]
    run_month_end(*args, max_stages=0)
    with pytest.raises(ValueError, match="other settings"):
        run_month_end(*args, CUSTOM_SETTINGS)
    assert len(run_month_end(*args, CUSTOM_SETTINGS, resume=False)) == 2
