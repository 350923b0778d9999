"""Tests for applying bank payments and matching them to invoices."""

from duebook import Ledger
from duebook.enrichment.rules import parse_dates
from duebook.functions.expressions import derive
from duebook.treasury.bank import apply_unassigned_payments, double_payments
from duebook.treasury.invoice_runs import build_payable_queue
from duebook.treasury.lump_sums import match_lump_payments
from duebook.treasury.run_search import find_unique_runs
from tests.awkward_ledger import EdgeCaseLedger, write_ledger
from tests.builders import create_df, invoices, payment, payments, values
from tests.comparison import assert_same_rows

AMOUNTS = ["invoice_amount", "amount_paid"]


def make_vendor_invoices(spark, *amounts):
    """Build open invoices I0, I1, ... for vendor V with references REF-9900000, REF-9900001, ..."""
    rows = [
        {
            "vendor_num": "V",
            "invoice_amount": amount,
            "invoice_reference": f"REF-990000{n}",
        }
        for n, amount in enumerate(amounts)
    ]
    return parse_dates(invoices(spark, *rows))


def test_unassigned_payments_are_applied_fifo(spark):
    cleared = [
        payment(1, 130),
        payment(1, 130),
        payment(2, 20),
        payment(3, 500),
        payment(4, -9),
    ]
    applied = apply_unassigned_payments(
        make_vendor_invoices(spark, 100, 50, 70), payments(spark, *cleared)
    )
    columns = "payment_id", "invoice_num", "applied_amount", "balance_after"
    expected = [
        (1, "I0", 100, 0),
        (1, "I1", 30, 20),
        (2, "I1", 20, 0),
        (3, "I2", 70, 0),
    ]
    assert sorted(values(applied, *columns)) == expected


def test_instalments_refunds_and_redeliveries_are_not_double_payments(spark):
    transfers = {"I0": [100, 100], "I1": [50, 50], "I2": [100, 100, -100]}
    cleared = [
        payment(int(invoice_num[1]) * 10 + n, amount, invoice_num=invoice_num)
        for invoice_num, amounts in transfers.items()
        for n, amount in enumerate(amounts)
    ]
    cleared += [payment(99, 100, invoice_num="I3")] * 2
    result = double_payments(
        make_vendor_invoices(spark, 100, 100, 100, 100), payments(spark, *cleared)
    )
    assert values(result, "invoice_num", "recoverable") == [("I0", 100)]


def test_lump_sums_are_matched_by_remittance_text_and_amount(spark, at_either_size):
    cleared = [
        payment(1, 5, remittance_text="settles ref9900000, REF-9900002"),
        payment(2, 10, remittance_text="inv 00001/I3"),
        payment(3, 48),
        payment(4, 70, remittance_text="inv 00006/77777"),
        payment(5, 1000),
        payment(6, 3, remittance_text="on account", currency="EUR"),
        payment(7, 1, "2025-06-26", remittance_text="REF-9900000 again"),
        payment(8, 1064, "2025-06-19", remittance_text="before they were posted"),
    ]
    invoices_df = make_vendor_invoices(spark, 1, 2, 4, 8, 16, 32, 64, 1000, 1000)
    matched = match_lump_payments(invoices_df, payments(spark, *cleared, *cleared))
    columns = (
        "payment_id",
        "invoice_num",
        "applied_amount",
        "unexplained_amount",
        "evidence",
    )
    expected = [
        (1, "I0", 1, 0, "note_and_amount"),
        (1, "I2", 4, 0, "note_and_amount"),
        (2, "I1", 2, 0, "note_and_amount"),
        (2, "I3", 8, 0, "note_and_amount"),
        (3, "I4", 16, 0, "statement"),
        (3, "I5", 32, 0, "statement"),
        (4, "I6", 64, 6, "note"),
        *[(row["payment_id"], None, 0, row["amount"], "none") for row in cleared[4:]],
    ]
    assert_same_rows(values(matched, *columns), expected)


def test_long_statement_is_settled_by_first_eligible_payment(spark, at_either_size):
    oldest_amounts = [100 + n for n in sorted(range(60), key=str)[:40]]
    statement_total = sum(oldest_amounts)
    cleared = [
        payment(1, statement_total, "2025-06-19"),
        payment(2, statement_total),
        payment(3, statement_total, "2025-06-26"),
        payment(4, 102, remittance_text="I2"),
    ]
    matched = match_lump_payments(
        make_vendor_invoices(spark, *range(100, 160)), payments(spark, *cleared)
    )
    columns = "payment_id", "applied_amount", "unexplained_amount", "evidence"
    expected = [
        *[(2, amount, 102, "contested") for amount in oldest_amounts if amount != 102],
        (4, 102, 0, "note_and_amount"),
        (1, 0, statement_total, "none"),
        (3, 0, statement_total, "none"),
    ]
    assert_same_rows(values(matched, *columns), expected)


def test_matches_long_invoice_runs_and_consecutive_statements(spark):
    amounts = [1000 + n**3 for n in range(100)]
    rows = [
        {
            "vendor_num": vendor,
            "invoice_num": f"{vendor}{n:03d}",
            "invoice_amount": amount,
        }
        for vendor in "ABC"
        for n, amount in enumerate(amounts)
    ]
    runs = {
        1: ("A", range(3, 9), "amount"),
        2: ("A", range(20, 90), "amount"),
        3: ("B", range(7), "statement"),
        4: ("B", range(7, 15), "statement"),
        6: ("B", range(15, 30), "statement"),
        8: ("C", range(40, 60), "amount"),
    }
    cleared = [payment(5, "0.01", vendor_num="B"), payment(7, "0.01", vendor_num="C")]
    for payment_id, (vendor, run, _) in runs.items():
        note = "up to C059" if vendor == "C" else None
        total = sum(amounts[n] for n in run)
        cleared.append(
            payment(payment_id, total, vendor_num=vendor, remittance_text=note)
        )
    matched = match_lump_payments(
        parse_dates(invoices(spark, *rows)), payments(spark, *cleared)
    )
    expected = [
        (payment_id, f"{vendor}{n:03d}", evidence)
        for payment_id, (vendor, run, evidence) in runs.items()
        for n in run
    ]
    actual = values(matched, "payment_id", "invoice_num", "evidence")
    assert_same_rows(actual, [*expected, (5, None, "none"), (7, None, "none")])


def test_matches_long_run_and_next_statement_after_payment_on_account(spark):
    amounts = [*(2**n for n in range(1, 9)), 5000, 5000]
    rows = [
        {
            "vendor_num": "V",
            "invoice_amount": amount,
            "posting_date": f"2025-06-{n + 10}",
        }
        for n, amount in enumerate(amounts)
    ]
    cleared = [
        payment(1, 77, "2025-06-12", remittance_text="on account"),
        payment(2, sum(amounts[2:8])),
        payment(3, 5000),
    ]
    matched = match_lump_payments(
        parse_dates(invoices(spark, *rows)), payments(spark, *cleared)
    )
    run_matches = [(2, f"I{n}", "amount") for n in range(2, 8)]
    actual = values(matched, "payment_id", "invoice_num", "evidence")
    assert_same_rows(actual, [(1, None, "none"), *run_matches, (3, "I8", "statement")])


def test_blockwise_run_search_matches_brute_force(spark, at_either_size):
    amounts = [1 + n * n % 17 for n in range(24)]
    early, late = "2025-06-01", "2025-06-09"
    posting_dates = [late if n == 11 else early for n in range(24)]
    base_schema = {"vendor_num": "string", "currency": "string", "day": "date"}
    schema = base_schema | {
        "invoice_num": "int",
        "balance": "decimal(18,2)",
        "is_payable": "boolean",
    }
    rows = [
        ("V", "USD", posting_dates[n], n, amount, True)
        for n, amount in enumerate(amounts)
    ]
    queue = build_payable_queue(create_df(spark, schema, rows))
    cases = [
        (day, total) for day in (early, late) for total in range(1, sum(amounts) + 2)
    ]
    expected = []
    for payment_id, (day, total) in enumerate(cases):
        start_offsets = [
            sum(amounts[:start])
            for end in range(25)
            for start in range(end)
            if sum(amounts[start:end]) == total and max(posting_dates[start:end]) <= day
        ]
        expected += [(payment_id, *start_offsets)] if len(start_offsets) == 1 else []
    schema = base_schema | {"amount": "decimal(18,2)", "payment_id": "bigint"}
    payments_df = create_df(
        spark, schema, [("V", "USD", *row, n) for n, row in enumerate(cases)]
    )
    assert_same_rows(
        values(find_unique_runs(payments_df, queue), "payment_id", "start"), expected
    )


def test_remittance_matching_handles_suffixes_multi_token_references_and_instalments(
    spark,
):
    references = (
        "AB-7001234 CD-7654321 2025/101 X-2025 EF-555 GH-9030 JK-8017 LM-44".split()
    )
    rows = [
        {"vendor_num": "V", "invoice_reference": reference} for reference in references
    ]
    notes = [
        (200, "inv 1234, 654321"),
        (100, "bill 2025/101"),
        (60, "EF-555"),
        (40, "ef 555"),
        (7, "within 30 days"),
        (100, "..17"),
        (130, "EF-555 LM-44"),
    ]
    cleared = [
        payment(n, amount, remittance_text=note)
        for n, (amount, note) in enumerate(notes)
    ]
    matched = match_lump_payments(
        parse_dates(invoices(spark, *rows)), payments(spark, *cleared)
    )
    expected = [
        (0, "I0", 100, 0, "note_and_amount"),
        (0, "I1", 100, 0, "note_and_amount"),
        (1, "I2", 100, 0, "note_and_amount"),
        (2, "I4", 60, 0, "note_and_amount"),
        (3, "I4", 40, 0, "note_and_amount"),
        (4, None, 0, 7, "none"),
        (5, "I6", 100, 0, "note_and_amount"),
        (6, "I7", 100, 30, "note"),
    ]
    columns = (
        "payment_id",
        "invoice_num",
        "applied_amount",
        "unexplained_amount",
        "evidence",
    )
    assert_same_rows(values(matched, *columns), expected)


def test_amount_matching_precision_and_recall_without_remittance_text(spark, data_dir):
    ledger = Ledger(spark, str(data_dir / "sf0.1"))
    invoices_df = parse_dates(ledger.invoices)
    confirmed = match_lump_payments(invoices_df, ledger.payments).where(
        "evidence = 'note_and_amount'"
    )
    assert confirmed.where("unexplained_amount != 0").isEmpty()
    ground_truth = set(values(confirmed, "payment_id", "invoice_num"))
    without_notes = match_lump_payments(
        invoices_df, derive(ledger.payments, remittance_text="string(NULL)")
    )
    amount_matches = without_notes.where("evidence IN ('amount', 'statement')")
    predicted = values(amount_matches, "payment_id", "invoice_num")
    verifiable = {pair for pair in predicted if pair[0] in dict(ground_truth)}
    assert len(verifiable & ground_truth) > 0.98 * len(verifiable)
    assert len(verifiable & ground_truth) > 0.6 * len(ground_truth)


def test_lump_sums_reconcile_and_no_invoice_is_overallocated(spark, tmp_path):
    ledger = Ledger(spark, str(write_ledger(tmp_path, EdgeCaseLedger(3).tables())))
    matched = match_lump_payments(
        parse_dates(ledger.invoices), ledger.payments
    ).toPandas()
    lump_sums = ledger.payments.where("invoice_num IS NULL AND amount > 0")
    assert set(matched.payment_id) == set(values(lump_sums, "payment_id"))
    pdf = ledger.invoices.dropna(subset=AMOUNTS).toPandas()
    invoice_key = ["vendor_num", "invoice_num"]
    balances = (
        pdf.assign(owed=pdf.invoice_amount - pdf.amount_paid)
        .groupby(invoice_key)
        .owed.max()
    )
    applied = matched.groupby(invoice_key).applied_amount.sum()
    assert all(amount <= balances[key] for key, amount in applied.items())
    per_payment = matched.groupby("payment_id")
    totals = per_payment.applied_amount.sum() + per_payment.unexplained_amount.first()
    assert (totals == per_payment.payment_amount.first()).all()
