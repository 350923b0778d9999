"""Deduplicate exported rows to one row per billing document."""

from pyspark.sql import DataFrame

from duebook.enrichment.rules import NOT_VOIDED
from duebook.operators.top import top_n_per_group

_DOCUMENT_KEYS = (
    "company_code",
    "vendor_num",
    "currency",
    "invoice_amount",
    "invoice_num",
    "IF(invoice_num IS NULL, invoice_reference, NULL)",
)


def deduplicate_billing_documents(invoices: DataFrame) -> DataFrame:
    """Return one row per non-voided invoice or credit note, for calculations that drive payments.

    Rows with the same account, invoice number and amount are duplicates or stale versions of one
    document, and the row with the largest absolute paid amount is kept. If the invoice number is
    null, the vendor's reference is used instead.
    """
    order_by = "abs(amount_paid) DESC, amount_paid, po_number DESC"
    return top_n_per_group(
        invoices.where(NOT_VOIDED), _DOCUMENT_KEYS, order_by, 1
    ).drop("place")
