"""Build vendor account statements listing invoices and payments with a running balance."""

from datetime import date

from pyspark.sql import DataFrame

from duebook.enrichment.rules import NOT_VOIDED
from duebook.functions.expressions import literal, aliased_columns
from duebook.functions.money import cast_to_total
from duebook.operators.grouping import SkewAwareGrouping
from duebook.operators.ordered import OrderedGroups
from duebook.sources.scratch import reusable, scratch_scope, store
from duebook.treasury.bank import ACCOUNT_KEYS


@scratch_scope()
def write_vendor_statements(
    invoices: DataFrame, payments: DataFrame, statement_date: date, folder: str
) -> DataFrame:
    """Overwrite ``<folder>/statements`` with the result of ``vendor_statements`` and return it."""
    return store(
        vendor_statements(invoices, payments, statement_date), f"{folder}/statements"
    )


def vendor_statements(
    invoices: DataFrame, payments: DataFrame, statement_date: date
) -> DataFrame:
    """Return numbered statement lines per account (vendor and currency) up to the statement date.

    Within a day, invoices come first, sorted by number and amount, followed by payments sorted by
    ID. Voided and incomplete invoices are excluded, and rows are deduplicated. Invoice dates must
    already be parsed.
    """
    invoice_entries = invoices.where(
        f"{NOT_VOIDED} AND invoice_num IS NOT NULL"
    ).select(
        *ACCOUNT_KEYS,
        "invoice_num",
        *aliased_columns(
            entry_date="posting_date", entry_type="'invoice'", amount="invoice_amount"
        ),
    )
    payment_entries = payments.select(
        *ACCOUNT_KEYS,
        "invoice_num",
        "payment_id",
        *aliased_columns(
            entry_date="date(paid_at)", entry_type="'payment'", amount="-amount"
        ),
    )
    entries = reusable(
        invoice_entries.unionByName(payment_entries, allowMissingColumns=True)
        .dropna(subset=[*ACCOUNT_KEYS, "amount"])
        .where(f"entry_date <= {literal(statement_date)}")
        .distinct()
    )
    sort_order = "entry_date", "entry_type", "payment_id", "invoice_num", "amount"
    return (
        OrderedGroups.of(
            entries, SkewAwareGrouping.measure(entries, *ACCOUNT_KEYS), *sort_order
        )
        .with_running_sums(line_no="1", owed="amount")
        .rows.select(
            *ACCOUNT_KEYS,
            "line_no",
            "entry_date",
            "entry_type",
            "invoice_num",
            "payment_id",
            "amount",
            *aliased_columns(balance=cast_to_total("owed")),
        )
    )
