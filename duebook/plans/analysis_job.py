"""Batch job that builds the eight business reports from the enriched CSV."""

from pyspark.sql import DataFrame, SparkSession

from duebook.plans.bundle import Report, publish_reports
from duebook.plans.notices import (
    REPEATED_NUMBER,
    find_duplicate_invoice_numbers,
    store_audit,
)
from duebook.reports import adhoc, questions
from duebook.schema import require_columns
from duebook.sources.csv_files import read_enriched_csv
from duebook.sources.scratch import materialize, scratch_scope

REPORTS = (
    Report(
        questions.late_payment_frequency, "Vendors most often paid late", "paid_late"
    ),
    Report(
        questions.days_to_pay_by_expense,
        "Payment speed per expense type",
        "paid_invoices",
    ),
    Report(
        questions.overdue_by_cost_center,
        "Overdue balance per cost center",
        "overdue_exposure_usd",
    ),
    Report(questions.pareto_vendor_spend, "Vendors ranked by spend", "total_spend_usd"),
    Report(
        questions.missed_discount_by_vendor,
        "Discounts won and lost",
        "value_missed_usd",
    ),
    Report(
        questions.on_time_by_payment_method, "Punctuality per payment method", "on_time"
    ),
    Report(
        questions.longest_blocked_invoices,
        "Blocked invoices, oldest first",
        "amount_usd",
    ),
    Report(questions.exception_summary, "Exceptions by urgency", "total_exposure_usd"),
)

_INPUT_COLUMNS = """
    invoice_num vendor_name posting_date cost_center expense_type payment_method status
    invoice_amount_usd outstanding_amount_usd days_to_pay days_past_due days_open_as_of_snapshot
    is_overdue late_payment_flag is_discount_eligible discount_captured_calc discount_missed_calc
    captured_discount_value missed_discount_value is_exception issue_type urgency_level
""".split()


def run_analysis(
    spark: SparkSession, source: str, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Write the eight reports for the enriched CSV at ``source`` and return their manifest.

    The invoices remain registered as the SQL view ``ap_data``. Duplicate invoice numbers only
    trigger a warning, and all of them are written to an audit table.

    Raises:
        FileNotFoundError: If the enrichment job has not written ``source`` yet.
        ValueError: If the file is missing columns required by the reports.
    """
    enriched_df = read_enriched_csv(spark, source)
    require_columns(enriched_df.columns, _INPUT_COLUMNS)
    with scratch_scope():
        invoices_df = materialize(
            adhoc.register_view(enriched_df).selectExpr(*_INPUT_COLUMNS)
        )
        store_audit(
            REPEATED_NUMBER, find_duplicate_invoice_numbers(invoices_df), folder
        )
        return publish_reports(invoices_df, REPORTS, folder, file_format)
