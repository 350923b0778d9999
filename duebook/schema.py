"""Ledger table schemas, defined as ordered mappings of column names to Spark SQL types."""

from collections.abc import Iterable, Mapping

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

INVOICE_SCHEMA = {
    "invoice_num": "string",
    "document_type": "string",
    "vendor_num": "string",
    "vendor_name": "string",
    "company_code": "string",
    "invoice_date": "string",
    "posting_date": "string",
    "fiscal_year": "int",
    "fiscal_period": "int",
    "due_date": "string",
    "payment_date": "string",
    "invoice_reference": "string",
    "po_number": "string",
    "gl_account": "string",
    "cost_center": "string",
    "expense_type": "string",
    "invoice_amount": MONEY_TYPE,
    "discount_terms": "string",
    "discount_amount": MONEY_TYPE,
    "discount_due_date": "string",
    "discount_captured": "boolean",
    "amount_paid": MONEY_TYPE,
    "currency": "string",
    "payment_method": "string",
    "payment_terms": "string",
    "payment_block": "string",
    "status": "string",
}

DATE_COLUMNS = (
    "invoice_date",
    "posting_date",
    "due_date",
    "payment_date",
    "discount_due_date",
)
AMOUNT_COLUMNS = ("invoice_amount", "discount_amount", "amount_paid")

# Columns required to enrich an export. Missing columns are reported in this order.
REQUIRED_COLUMNS = (
    "invoice_num",
    "invoice_date",
    "posting_date",
    "due_date",
    "payment_date",
    "invoice_amount",
    "amount_paid",
    "currency",
    "status",
    "vendor_num",
    "po_number",
    "discount_terms",
    "discount_amount",
    "discount_due_date",
)

# Columns added by enrichment, in the order they appear in the dashboard file.
DERIVED_SCHEMA = {
    "fx_rate_used": "double",
    "invoice_amount_usd": MONEY_TYPE,
    "amount_paid_usd": MONEY_TYPE,
    "days_to_pay": "int",
    "outstanding_amount": MONEY_TYPE,
    "outstanding_amount_usd": MONEY_TYPE,
    "is_overdue": "boolean",
    "days_past_due": "int",
    "aging_bucket": "string",
    "is_discount_eligible": "boolean",
    "discount_captured_calc": "boolean",
    "discount_missed_calc": "boolean",
    "captured_discount_value": MONEY_TYPE,
    "missed_discount_value": MONEY_TYPE,
    "is_po_based": "boolean",
    "has_po_exception": "boolean",
    "first_pass_match": "boolean",
    "late_payment_flag": "boolean",
    "blocked_over_30_days": "boolean",
    "in_review_over_15_days": "boolean",
    "missed_discount_flag": "boolean",
    "duplicate_risk_flag": "boolean",
    "posting_month_num": "int",
    "posting_month_name": "string",
    "posting_month_label": "string",
    "is_exception": "boolean",
    "issue_type": "string",
    "urgency_level": "string",
    "urgency_sort": "int",
    "days_open_as_of_snapshot": "int",
}

TYPED_INVOICE_SCHEMA = INVOICE_SCHEMA | dict.fromkeys(DATE_COLUMNS, "date")
ENRICHED_INVOICE_SCHEMA = TYPED_INVOICE_SCHEMA | DERIVED_SCHEMA

INVOICE_CHANGE_SCHEMA = {
    "update_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
    "sent_at": "timestamp_ntz",
} | INVOICE_SCHEMA

PAYMENT_SCHEMA = {
    "payment_id": "bigint",
    "paid_at": "timestamp_ntz",
    "sent_at": "timestamp_ntz",
    "vendor_num": "string",
    "invoice_num": "string",
    "amount": MONEY_TYPE,
    "currency": "string",
    "payment_method": "string",
    "remittance_text": "string",
}

VENDOR_SCHEMA = {
    "vendor_num": "string",
    "vendor_name": "string",
    "parent_vendor_num": "string",
    "tax_id": "string",
    "bank_account": "string",
    "currency": "string",
    "payment_terms": "string",
    "is_active": "boolean",
}

PURCHASE_ORDER_SCHEMA = {
    "po_number": "string",
    "vendor_num": "string",
    "company_code": "string",
    "order_date": "date",
    "currency": "string",
    "order_amount": MONEY_TYPE,
}

MARKET_RATE_SCHEMA = {
    "currency": "string",
    "rate_date": "date",
    "rate_to_usd": "decimal(12,6)",
}

EXPORT_LINE_SCHEMA = {"file_name": "string", "line_no": "int", "line_text": "string"}

# Schema of each table in a ledger folder, keyed by table name.
TABLE_SCHEMAS = {
    "ap_invoices": INVOICE_SCHEMA,
    "ap_invoice_updates": INVOICE_CHANGE_SCHEMA,
    "ap_payments": PAYMENT_SCHEMA,
    "ap_vendor_master": VENDOR_SCHEMA,
    "ap_purchase_orders": PURCHASE_ORDER_SCHEMA,
    "ap_fx_rates": MARKET_RATE_SCHEMA,
    "ap_export_lines": EXPORT_LINE_SCHEMA,
}


def select_fields(schema: Mapping[str, str], *names: str) -> dict[str, str]:
    """Return a schema containing only the named columns."""
    return {name: schema[name] for name in names}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def require_columns(
    columns: Iterable[str],
    required: Iterable[str] = REQUIRED_COLUMNS,
    source: str = "The input",
) -> None:
    """Raise a ``ValueError`` listing any missing required columns."""
    available = set(columns)
    if missing := [name for name in required if name not in available]:
        raise ValueError(f"{source} lacks required columns: {', '.join(missing)}")
