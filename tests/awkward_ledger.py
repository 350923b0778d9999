"""Generate a random ledger with skewed keys, ties, nulls, duplicates and malformed values.

All names, tax ids, accounts and corrupted lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from duebook import schema
from tests.builders import write_parquet

_FILES_PER_TABLE = 3
_AMOUNTS = [
    "100.00",
    "100.00",
    "100.00",
    "50.00",
    "37.50",
    "0.01",
    "0.00",
    "-50.00",
    "9999.99",
]
_CURRENCIES = ["USD"] * 5 + ["EUR", "EUR", "MXN", "GBP", "eur", ""]
_STATUSES = ["Paid", "Open", "Overdue", "Blocked", "In Review"] * 3 + [
    "Partially Paid",
    "Voided",
    "paid",
    "",
]
_NAMES = [
    "Acme Tools",
    "ACME tools!",
    "Acme Tools Ltd",
    'Bolt, "B"',
    "Éclair",
    "Abc",
    "a",
    " ",
    "",
]
_REFERENCES = [
    "AB-1234",
    "ab1234",
    "AB-1243",
    "AB-12",
    "XAB-12345",
    "A",
    "--",
    "a\\b\nc",
    "ß1234",
]
_BAD_DATES = [
    "",
    "junk",
    "2025-02-30",
    "2025-6-1",
    " 2025-06-01",
    "2025-06-01 10:00",
    "0000-01-01",
]
_EXTREME_DATES = ["0001-01-01", "1582-10-10", "2023-12-31", "2024-06-15", "9999-12-31"]


def write_ledger(folder, tables):
    for name, table_schema in schema.TABLE_SCHEMAS.items():
        for part in range(_FILES_PER_TABLE):
            rows = tables.get(name, [])[part::_FILES_PER_TABLE]
            write_parquet(
                folder / f"{name}.parquet" / f"{part}.parquet", table_schema, rows
            )
    return folder


class EdgeCaseLedger(random.Random):
    def tables(self):
        return {
            "ap_invoices": self.with_copies([self.invoice() for _ in range(500)]),
            "ap_invoice_updates": self.with_copies(
                [self.change(n) for n in range(300)]
            ),
            "ap_payments": self.with_copies([self.payment(n) for n in range(300)]),
            "ap_vendor_master": [self.vendor(n) for n in range(30)],
            "ap_purchase_orders": [self.order(n) for n in range(6)],
            "ap_fx_rates": self.rates(),
            "ap_export_lines": [line for n in range(8) for line in self.export(n)],
        }

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        )
        self.shuffle(rows)
        return rows

    def with_nulls(self, row):
        return {
            name: None if self.random() < 0.06 else value for name, value in row.items()
        }

    def key(self, prefix, cardinality):
        return f"{prefix}{0 if self.random() < 0.35 else self.randrange(cardinality)}"

    def day(self):
        if self.random() < 0.1:
            return self.choice(_BAD_DATES + _EXTREME_DATES)
        days_ago = self.choice(
            [-8, -7, -1, 0, 0, 1, 1, 15, 16, 30, 31, 60, 61, 90, 91, 200]
        )
        return str(date(2025, 6, 30) - timedelta(days_ago))

    def moment(self, start_time):
        offset = timedelta(
            days=self.randrange(75), microseconds=self.choice([0, 0, 0, 1, 999_999])
        )
        return start_time + offset

    def invoice(self):
        amount = self.choice(_AMOUNTS + [f"{self.uniform(1, 300):.2f}"] * 5)
        row = {
            "invoice_num": (
                self.key("N", 600) if self.random() < 0.7 else self.key("N", 40)
            ),
            "document_type": self.choice(["DI", "OI"]),
            "vendor_num": self.key("V", 35),
            "vendor_name": self.choice(_NAMES),
            "company_code": self.choice(["C1", "C1", "C1", "C2"]),
            "fiscal_year": 2025,
            "fiscal_period": self.randint(1, 13),
            "invoice_reference": self.choice(_REFERENCES),
            "po_number": self.choice(
                [self.key("PO", 8)] * 5 + ["", "\t", "\u00a0", " PO1\u3000"]
            ),
            "gl_account": self.choice(["0100", "0200"]),
            "cost_center": self.choice(["K1", "K1", "K2"]),
            "expense_type": self.choice(["Rent", "Rent", "Travel, Meals"]),
            "invoice_amount": amount,
            "discount_terms": self.choice(["Net 30", "2/10 Net 30", "12/100"]),
            "discount_amount": self.choice(["0.00", "0.00", "2.00", "37.50"]),
            "discount_captured": self.choice([True, False, None]),
            "amount_paid": self.choice(
                [amount, "0.00", "0.00", "0.00", "49.99", "-1.00"]
            ),
            "currency": self.choice(_CURRENCIES),
            "payment_method": self.choice(["ACH", "Wire", "", " "]),
            "payment_terms": self.choice(["Net 30", "Net 15"]),
            "payment_block": self.choice(["A", None]),
            "status": self.choice(_STATUSES),
        }
        return self.with_nulls(row | {name: self.day() for name in schema.DATE_COLUMNS})

    def change(self, number):
        change_type = self.choice("IIIUUUUD")
        changed_at = self.moment(datetime(2025, 7, 1))
        return (self.invoice() if change_type != "D" or self.random() < 0.3 else {}) | {
            "update_id": number,
            "change_type": change_type,
            "changed_at": changed_at,
            "sent_at": changed_at
            + timedelta(hours=self.choice([0, 0, 1, 72, 73, 900])),
            "invoice_num": self.key("N", 60),
        }

    def payment(self, number):
        paid_at = self.moment(datetime(2025, 6, 1))
        invoice_num = self.choice([self.key("N", 60), None])
        payee = {"vendor_num": self.key("V", 35), "invoice_num": invoice_num}
        return self.with_nulls(
            payee | {"remittance_text": self.choice(_REFERENCES)}
        ) | {
            "payment_id": number,
            "paid_at": paid_at,
            "sent_at": paid_at + timedelta(days=self.choice([0, 0, 40])),
            "amount": self.choice(_AMOUNTS[:-1]),
            "currency": self.choice(_CURRENCIES),
        }

    def vendor(self, number):
        row = {
            "vendor_name": self.choice(_NAMES),
            "parent_vendor_num": self.key("V", 36),
            "tax_id": self.choice(["t-", "T ", "-"])
            + self.choice([str(self.randrange(40)), ""]),
            "bank_account": self.choice([f"T{self.randrange(30)}", "-"]),
            "is_active": self.random() < 0.8,
        }
        return self.with_nulls(row) | {"vendor_num": f"V{number}"}

    def order(self, number):
        row = {
            "vendor_num": "V0",
            "company_code": "C1",
            "order_date": date(2025, 1, 1 + number),
            "currency": "USD" if number < 4 else "EUR",
            "order_amount": self.choice([100, 1000, 50000]),
        }
        return self.with_nulls(row) | {"po_number": f"PO{number}"}

    def rates(self):
        return [
            {"currency": currency, "rate_date": date(2025, 6, 30) - timedelta(days_ago)}
            | self.with_nulls({"rate_to_usd": f"{self.uniform(0.05, 1.3):.6f}"})
            for currency, day_range in {
                "EUR": (-5, 80),
                "MXN": (20, 400),
                "GBP": (-7, -1),
            }.items()
            for days_ago in self.sample(range(*day_range), 6)
        ]

    def export(self, number):
        columns = [
            *self.sample(list(schema.INVOICE_SCHEMA), self.choice([26, 27, 27])),
            "status",
            "extra",
        ]
        header = ",".join(map(self.field, columns))
        lines = [self.choice(["", "\ufeff"]) + header]
        for _ in range(80 if number == 0 else self.randrange(12)):
            row = self.invoice()
            if self.random() < 0.3:
                edge_value = self.choice(
                    ["1,5", "(2)", "1.234", "1.", "-", " 1", "TRUE", "٣", "1" * 17]
                )
                row[
                    self.choice(
                        [*schema.AMOUNT_COLUMNS, "fiscal_year", "discount_captured"]
                    )
                ] = edge_value
            line = (
                ",".join(self.field(row.get(name)) for name in columns[:-2])
                + ",second,x"
            )
            malformed_lines = [
                "",
                header,
                line[:-9],
                line + ",",
                line + '"',
                '"' + line,
                '"a"b' + line,
            ]
            lines.append(line if self.random() < 0.7 else self.choice(malformed_lines))
        first_line_no = 2 if number == 7 else 1
        return [
            {"file_name": f"{number}.csv", "line_no": line_no, "line_text": line}
            for line_no, line in enumerate(lines, start=first_line_no)
        ]

    def field(self, value):
        text = "" if value is None else str(value).replace("\n", " ")
        needs_quotes = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or self.random() < 0.05
            else text
        )
