"""Reconcile invoices reported as paid against bank payments as both streams arrive."""

from pyspark.sql import DataFrame, SparkSession

from duebook.changes.feed import IS_DELETE
from duebook.enrichment.rules import IS_PAID
from duebook.functions.expressions import derive
from duebook.operators.grouping import join_many_to_many
from duebook.schema import (
    INVOICE_CHANGE_SCHEMA,
    MONEY_TYPE,
    PAYMENT_SCHEMA,
    select_fields,
)
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.batch_tables import BatchLog, Clustering
from duebook.streaming.job import (
    MicroBatchJob,
    append_deduplicated,
    filter_to_batch_range,
)

CLEARING_DAYS = 7

_DAY_SCHEMA = {"day": "date"}
_CLAIM_SCHEMA = select_fields(
    INVOICE_CHANGE_SCHEMA, "update_id", "invoice_num", "changed_at", "amount_paid"
)
_BANK_DETAILS_SCHEMA = select_fields(PAYMENT_SCHEMA, "payment_id", "paid_at") | {
    "bank_amount": MONEY_TYPE
}
_CLEARED_PAYMENT_SCHEMA = (
    select_fields(PAYMENT_SCHEMA, "invoice_num") | _BANK_DETAILS_SCHEMA
)


def union_claims_and_payments(changes: DataFrame, payments: DataFrame) -> DataFrame:
    """Union claims from the change feed with the payment stream to build the job's input."""
    claims = changes.where(f"{IS_PAID} AND NOT {IS_DELETE}")
    cleared_payments = derive(
        payments.where("invoice_num IS NOT NULL"), bank_amount="amount"
    )
    return claims.selectExpr(*_CLAIM_SCHEMA, "date(changed_at) AS day").unionByName(
        cleared_payments.selectExpr(*_CLEARED_PAYMENT_SCHEMA, "date(paid_at) AS day"),
        allowMissingColumns=True,
    )


class PaymentConfirmationStream(MicroBatchJob):
    """Matches each claim (a change that reports an invoice as Paid) to bank payments.

    A payment confirms a claim if it references the same invoice and clears within seven days after
    the claim. They are matched once both have arrived, in either order and however late. Build the
    job's input with ``union_claims_and_payments``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, folder, settings)
        by_claim = Clustering("update_id")
        by_payment = Clustering("payment_id")
        self._claims = BatchLog(
            spark, f"{folder}/claims", _CLAIM_SCHEMA | _DAY_SCHEMA, by_claim
        )
        self._payments = BatchLog(
            spark,
            f"{folder}/payments",
            _CLEARED_PAYMENT_SCHEMA | _DAY_SCHEMA,
            by_payment,
        )
        self._confirmed = BatchLog(
            spark, f"{folder}/confirmed", _CLAIM_SCHEMA | _BANK_DETAILS_SCHEMA, by_claim
        )

    def process(self, batch: DataFrame, name: str) -> None:
        claims = batch.where("update_id IS NOT NULL").selectExpr(
            *_CLAIM_SCHEMA, *_DAY_SCHEMA
        )
        payments = batch.where("payment_id IS NOT NULL").selectExpr(
            *_CLEARED_PAYMENT_SCHEMA, *_DAY_SCHEMA
        )
        new_claims = append_deduplicated(self._claims, name, claims, "update_id")
        new_payments = append_deduplicated(self._payments, name, payments, "payment_id")
        all_payments = filter_to_batch_range(
            self._payments.read(), new_claims, "day", CLEARING_DAYS
        )
        prior_claims = filter_to_batch_range(
            self._claims.before(name), new_payments, "day", CLEARING_DAYS
        )
        matches = _match_claims_to_payments(new_claims, all_payments).unionByName(
            _match_claims_to_payments(prior_claims, new_payments)
        )
        self._confirmed.combine(before=name)
        self._confirmed.append(name, matches)

    def read(self) -> DataFrame:
        """Return one row per claim-payment match, plus unconfirmed claims with null payment columns."""
        committed_batches = self._confirmed.batches()
        confirmed = self._confirmed.read(committed_batches)
        claims = self._claims.through(max(committed_batches, default=""))
        unconfirmed = claims.join(confirmed, "update_id", "left_anti")
        results = confirmed.unionByName(
            unconfirmed.drop(*_DAY_SCHEMA), allowMissingColumns=True
        )
        return results.selectExpr(
            "update_id", "payment_id", "* EXCEPT (update_id, payment_id)"
        )


def _match_claims_to_payments(claims: DataFrame, payments: DataFrame) -> DataFrame:
    """Join claims to payments in the clearing window. The week join key limits fan-out on hot invoices."""
    week = f"floor(unix_date(day) / {CLEARING_DAYS})"
    claims_by_week = derive(claims, week=f"explode(array({week}, {week} + 1))")
    return (
        join_many_to_many(
            claims_by_week, derive(payments, week=week), ["invoice_num", "week"]
        )
        .where(
            f"paid_at BETWEEN changed_at AND changed_at + INTERVAL {CLEARING_DAYS} DAYS"
        )
        .selectExpr(*_CLAIM_SCHEMA, *_BANK_DETAILS_SCHEMA)
    )
