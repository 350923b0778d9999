"""Tests for model performance on held-out invoices and for data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest

from duebook import EnrichedLedger, enrich_rows
from duebook.models import effects, expense_coding, queries
from duebook.models.anomalies import score_anomalies
from duebook.models.expense_coding import ExpenseTypeModel
from duebook.models.payment_behaviour import (
    DAYS_TO_PAY,
    HoldRiskModel,
    LatePaymentModel,
    PaymentDateModel,
)
from duebook.models.segments import FEATURES, vendor_segments
from duebook.models.volume_forecast import forecast_invoice_volume
from duebook.schema import INVOICE_SCHEMA
from tests.builders import PAID, invoices, values
from tests.interruptions import InjectedFailure, fail_at_call

NULL_INVOICE = dict.fromkeys(INVOICE_SCHEMA)


@pytest.fixture
def ledger(data_dir):
    return str(data_dir / "sf0.01")


def make_enriched_invoices(spark, *overrides):
    return enrich_rows(invoices(spark, *overrides))


def area_under_curve(labels, scores):
    is_positive = labels.astype(bool)
    n_positive = is_positive.sum()
    return (scores.rank()[is_positive].mean() - (n_positive + 1) / 2) / (
        len(is_positive) - n_positive
    )


def test_late_payment_model_auc_and_calibration(spark, ledger):
    scored = queries.late_payment_risk(spark, ledger).toPandas()
    assert scored.late_probability.between(0, 1).all()
    labelled = scored.dropna(subset="paid_late")
    assert area_under_curve(labelled.paid_late, labelled.late_probability) > 0.8
    assert labelled.late_probability.mean() == pytest.approx(
        labelled.paid_late.mean(), abs=0.04
    )


def test_payment_date_model_beats_median_baseline(spark, ledger):
    scored = queries.payment_date_prediction(spark, ledger).toPandas()
    history_df = EnrichedLedger(spark, ledger).dated.where("year(posting_date) < 2025")
    median = history_df.selectExpr(f"median({DAYS_TO_PAY})").first()[0]
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae < 0.75 * (scored.actual_days - median).abs().mean()
    payment_lags = scored.predicted_payment_date - scored.posting_date
    assert [lag.days for lag in payment_lags] == list(scored.predicted_days)


def test_hold_risk_model_auc(spark, ledger):
    scored = queries.invoice_hold_risk(spark, ledger).toPandas()
    assert area_under_curve(scored.is_held, scored.hold_score) > 0.66


def test_expense_type_model_accuracy_and_calibration(spark, ledger):
    scored = queries.expense_type_suggestion(spark, ledger).toPandas()
    assert scored.suggested_expense_type.notna().all()
    labelled = scored.dropna(subset="expense_type")
    accuracy = (labelled.expense_type == labelled.suggested_expense_type).mean()
    assert accuracy > 0.83
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.05)


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (LatePaymentModel, "late_probability"),
        (PaymentDateModel, "predicted_days"),
        (HoldRiskModel, "hold_score"),
    ],
)
def test_saved_model_uses_vendor_history_without_target_leakage(
    spark, tmp_path, at_either_size, model, prediction
):
    good = {"vendor_num": "good"}
    bad = {"vendor_num": "bad"}
    early = PAID | {"payment_date": "2025-06-25"}
    late = PAID | {"payment_date": "2025-08-25"}
    history = [good | early, bad | late, bad | {"status": "Blocked"}] * 20
    model(str(tmp_path)).fit(make_enriched_invoices(spark, *history, NULL_INVOICE))

    test_df = make_enriched_invoices(
        spark, good, {}, NULL_INVOICE | {"invoice_num": "I2"}, *[bad] * 6, bad | early
    )
    scored = model(str(tmp_path)).score(test_df).orderBy("invoice_num")
    good_score, unseen_score, null_score, *bad_scores = values(scored, prediction)
    assert len(set(bad_scores)) == 1
    assert (
        good_score
        < min(unseen_score, null_score)
        <= max(unseen_score, null_score)
        < bad_scores[0]
    )


@pytest.mark.parametrize("history", [[], [PAID | {"payment_date": "2025-08-25"}] * 50])
def test_late_payment_model_handles_empty_or_single_class_history(
    spark, tmp_path, history
):
    model = LatePaymentModel(str(tmp_path)).fit(make_enriched_invoices(spark, *history))
    assert (
        0.5
        <= model.score(make_enriched_invoices(spark, {})).first().late_probability
        < 1
    )


@pytest.mark.parametrize(
    ("kind", "module"), [(HoldRiskModel, effects), (ExpenseTypeModel, expense_coding)]
)
def test_scoring_fails_after_interrupted_training(spark, tmp_path, kind, module):
    model = kind(str(tmp_path))
    df = make_enriched_invoices(spark, {})
    model.fit(df)
    with fail_at_call(module, "store", 2), pytest.raises(InjectedFailure):
        model.fit(df)
    with pytest.raises(FileNotFoundError, match="Train it first"):
        model.score(df)


def test_training_includes_advance_payments(spark, tmp_path):
    in_advance, on_terms = (
        PAID | {"payment_date": day} for day in ("2025-06-01", "2025-07-20")
    )
    model = PaymentDateModel(str(tmp_path)).fit(
        make_enriched_invoices(spark, *[in_advance] * 50, on_terms)
    )
    assert model.score(make_enriched_invoices(spark, {})).first().predicted_days == 0


def test_suggestions_fall_back_from_vendor_to_name_token_to_majority_class(
    spark, tmp_path
):
    haulier = {
        "vendor_num": "H",
        "vendor_name": "Swift Haulage",
        "expense_type": "Freight",
    }
    model = ExpenseTypeModel(str(tmp_path))
    model.fit(
        make_enriched_invoices(spark, *[haulier] * 3, *[{"expense_type": "Rent"}] * 4)
    )
    miscoded = {"vendor_num": "H", "expense_type": "Rent"}
    unseen_vendor = {"vendor_name": "Slow-HAULAGE"}
    scored = model.score(
        make_enriched_invoices(
            spark, miscoded, unseen_vendor, NULL_INVOICE | {"invoice_num": "I2"}
        )
    )
    suggestions = values(
        scored.orderBy("invoice_num"), "suggested_expense_type", "confidence"
    )
    assert suggestions == [("Freight", 0.75), ("Freight", 0.75), ("Rent", 0.5)]


def test_segments_are_compact(spark, ledger):
    vendors = queries.vendor_segments(spark, ledger).toPandas()
    features = vendors[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(vendors.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == vendors.segment).mean() > 0.95
    assert (
        distances[vendors.index, vendors.segment].sum()
        < 0.55 * (scaled.to_numpy() ** 2).sum()
    )


def test_segmentation_handles_fewer_distinct_vendors_than_segments(spark):
    overdue = {"vendor_num": "V2", "due_date": "2025-01-01", "invoice_amount": 300}
    df = make_enriched_invoices(
        spark,
        {},
        {},
        {"invoice_amount": -100},
        overdue,
        {"currency": None},
        NULL_INVOICE,
    )
    first, duplicate, mixed, null_currency = sorted(values(vendor_segments(df)))
    assert first[1:] == duplicate[1:]
    assert mixed[1:5] == pytest.approx((np.log(2), np.log(201), 0, 0.5))
    assert null_currency[1:5] == (0, 0, 0, 0)


def test_forecast_beats_recent_mean_baseline(spark, ledger):
    forecast = queries.invoice_volume_forecast(spark, ledger).toPandas()
    error = (forecast.actual_invoices - forecast.forecast_invoices).abs().sum()
    assert (
        error
        < 0.7 * (forecast.actual_invoices - forecast.baseline_invoices).abs().sum()
    )


def test_forecast_learns_weekly_seasonality_without_lookahead(spark):
    monday = date(2025, 6, 2)
    history = [monday - timedelta(weeks=n) for n in range(1, 20)] * 7
    rows = [
        {"posting_date": str(day), "company_code": None}
        for day in history + [monday] * 50
    ]
    new_company = {"posting_date": "2025-06-03", "company_code": "new"}
    forecast = forecast_invoice_volume(
        make_enriched_invoices(spark, *rows, new_company, NULL_INVOICE), monday, days=2
    )
    assert values(forecast.orderBy("forecast_date")) == [
        (None, monday, 50, 1, pytest.approx(7)),
        (None, monday + timedelta(1), 0, 1, 0),
    ]


def test_forecast_learns_weekly_seasonality_from_full_history(spark):
    monday = date(2025, 6, 2)
    recent_mondays = [monday - timedelta(weeks=n) for n in range(1, 9)]
    old_tuesdays = [monday - timedelta(weeks=n, days=-1) for n in range(60, 70)]
    rows = [{"posting_date": str(day)} for day in recent_mondays + old_tuesdays]
    forecast = forecast_invoice_volume(
        make_enriched_invoices(spark, *rows), monday, days=3
    )
    counts = values(forecast.orderBy("forecast_date"), "forecast_invoices")
    assert [count > 0 for count in counts] == [True, True, False]


def test_rare_combination_of_common_values_scores_highest(spark):
    freight = {"vendor_num": "V", "expense_type": "Freight", "cost_center": "K550"}
    rent = freight | {"expense_type": "Rent", "invoice_amount": 10_000}
    anomalies = freight | {"invoice_amount": 10_000}, rent | {"cost_center": "K630"}
    scored = score_anomalies(
        make_enriched_invoices(spark, *anomalies, *[rent, freight] * 30)
    )
    flagged = values(scored.where("anomaly_score > 1"), "invoice_num", "main_reason")
    assert sorted(flagged) == [("I0", "amount"), ("I1", "cost_center")]


def test_injected_anomalies_score_highest_with_expected_reason(spark, at_either_size):
    small = {"vendor_num": "small"}
    large = {"vendor_num": None, "invoice_amount": 10_000}
    anomalies = [
        small | {"invoice_num": "amount", "invoice_amount": 10_000},
        large | {"invoice_num": "days_allowed", "due_date": "2099-12-31"},
        small | {"invoice_num": "share_paid", "amount_paid": 200},
    ]
    scored = score_anomalies(
        make_enriched_invoices(spark, *[small, large] * 30, *anomalies, {})
    )
    assert scored.where("anomaly_score = 0 AND main_reason IS NULL").count() >= 60
    flagged = values(scored.where("anomaly_score > 2"), "invoice_num", "main_reason")
    assert sorted(flagged) == [
        (row["invoice_num"], row["invoice_num"]) for row in anomalies
    ]
