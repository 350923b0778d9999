"""Late payment, payment date and hold risk models for newly posted invoices.

The models require parsed dates and USD amounts. Features use only what is known at posting time,
never the status or any payment fields.
"""

from typing import Self

from pyspark.sql import DataFrame

from duebook.enrichment.rules import IS_HELD, IS_PAID
from duebook.functions.expressions import derive
from duebook.models.effects import IDENTITY, LOG_ODDS, EffectsModel

PAID_LATE = f"IF({IS_PAID}, payment_date > due_date, NULL)"
DAYS_TO_PAY = f"IF({IS_PAID}, datediff(payment_date, posting_date), NULL)"

# Amounts are bucketed on a log scale: each band's upper bound is about 2.7 times the previous one.
_HOLD_LEVELS = {
    "size_band": "floor(ln(1 + abs(invoice_amount_usd)))",
    "vendor": "vendor_num",
}
_PAYMENT_LEVELS = {"terms": "payment_terms"} | _HOLD_LEVELS


class LatePaymentModel:
    """Predicts the probability of payment after the due date from terms, amount and vendor."""

    def __init__(self, folder: str):
        self._model = EffectsModel(folder, _PAYMENT_LEVELS, LOG_ODDS, prior_rows=4)

    def fit(self, invoices: DataFrame) -> Self:
        """Fit on Paid invoices that have both a payment date and a due date, and save the model."""
        self._model.fit(invoices, PAID_LATE)
        return self

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``late_probability`` using the saved model."""
        return self._model.predict(invoices, "late_probability")


class PaymentDateModel:
    """Predicts the days from posting to payment from terms, amount and vendor.

    Days are averaged on a log scale so that a few very late payments do not skew the
    prediction.
    """

    def __init__(self, folder: str):
        self._model = EffectsModel(folder, _PAYMENT_LEVELS, IDENTITY, prior_rows=2)

    def fit(self, invoices: DataFrame) -> Self:
        """Fit on Paid invoices, treating advance payments as 0 days, and save the model."""
        self._model.fit(invoices, f"log1p(IF({DAYS_TO_PAY} < 0, 0, {DAYS_TO_PAY}))")
        return self

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``predicted_days`` and ``predicted_payment_date`` using the saved model."""
        days_expr = "greatest(int(rint(expm1(_log_days))), 0)"
        return derive(
            self._model.predict(invoices, "_log_days"),
            predicted_days=days_expr,
            predicted_payment_date=f"date_add(posting_date, {days_expr})",
        ).drop("_log_days")


class HoldRiskModel:
    """Predicts the probability that an invoice is Blocked or In Review from amount and vendor.

    Dates are deliberately excluded: recent invoices are held more often only because their holds
    have not been cleared yet.
    """

    def __init__(self, folder: str):
        self._model = EffectsModel(folder, _HOLD_LEVELS, LOG_ODDS, prior_rows=25)

    def fit(self, invoices: DataFrame) -> Self:
        """Fit on all invoices and save the model."""
        self._model.fit(invoices, IS_HELD)
        return self

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``hold_score`` using the saved model."""
        return self._model.predict(invoices, "hold_score")
