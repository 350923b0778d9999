"""Test data builders. Each row specifies only the fields that override the defaults."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from duebook import schema
from duebook.enrichment.enrich import enrich_invoices

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
}
_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
    "decimal(12,6)": Decimal,
}

OPEN_INVOICE = {
    "vendor_name": "Acme",
    "company_code": "C1",
    "invoice_date": "2025-06-18",
    "posting_date": "2025-06-20",
    "due_date": "2025-07-20",
    "invoice_amount": 100,
    "amount_paid": 0,
    "discount_terms": "Net 30",
    "discount_amount": 0,
    "currency": "USD",
    "status": "Open",
}
PAID = {"status": "Paid", "amount_paid": 100}
DISCOUNTED = {"discount_terms": "2/10 Net 30", "discount_amount": 2}


def arrow_table(table_schema, rows):
    """Build an Arrow table, parsing dates, timestamps and amounts. Missing fields become null."""

    def build_column(name, sql_type):
        values = [row.get(name) for row in rows]
        if parse := _PARSERS.get(sql_type):
            values = [None if value is None else parse(str(value)) for value in values]
        return pa.array(values, _ARROW_TYPES[sql_type])

    return pa.table(
        {name: build_column(name, sql_type) for name, sql_type in table_schema.items()}
    )


def write_parquet(path, table_schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table_schema, rows), path)


def create_df(spark, table_schema, rows):
    """Create a DataFrame from dictionaries, or from tuples in schema order."""
    rows = [
        row if isinstance(row, dict) else dict(zip(table_schema, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        arrow_table(table_schema, rows), schema.to_ddl(table_schema)
    )


def make_invoice_rows(*overrides):
    """Build rows that default to open 100 USD invoices I0, I1, ..., each with a distinct vendor."""
    return [
        OPEN_INVOICE | {"invoice_num": f"I{n}", "vendor_num": f"V{n}"} | row_overrides
        for n, row_overrides in enumerate(overrides)
    ]


def invoices(spark, *overrides):
    return create_df(spark, schema.INVOICE_SCHEMA, make_invoice_rows(*overrides))


def enriched(spark, *overrides):
    return enrich_invoices(invoices(spark, *overrides))


def change(update_id, invoice_num, changed_at, change_type="U", **difference):
    """Build a CDC record for an open invoice of vendor V, with no delivery delay."""
    payload = {} if change_type == "D" else OPEN_INVOICE | {"vendor_num": "V"}
    envelope = {
        "update_id": update_id,
        "change_type": change_type,
        "invoice_num": invoice_num,
    }
    return (
        payload
        | envelope
        | {"changed_at": changed_at, "sent_at": changed_at}
        | difference
    )


def changes(spark, *rows):
    return create_df(spark, schema.INVOICE_CHANGE_SCHEMA, rows)


def payment(payment_id, amount, paid_at="2025-06-25", **difference):
    """Build a USD payment to vendor V with no invoice number."""
    defaults = {
        "payment_id": payment_id,
        "amount": amount,
        "vendor_num": "V",
        "currency": "USD",
    }
    return defaults | {"paid_at": paid_at, "sent_at": paid_at} | difference


def payments(spark, *rows):
    return create_df(spark, schema.PAYMENT_SCHEMA, rows)


def values(df, *columns):
    """Collect rows in order as tuples, or scalars if one column is given. Decimals become floats."""
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in (df.select(*columns) if columns else df).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows
