"""Aggregates based on mergeable sketches, whose memory use does not grow with the invoice count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from duebook.enrichment.rules import IS_PAID
from duebook.functions.dates import month_start
from duebook.functions.expressions import derive, aliased_columns
from duebook.sources.batch_tables import BatchLog

# 2^14 registers: at most 16 KB per sketch, for a standard error of about 0.8 percent.
_VENDOR_SKETCH_LG_CONFIG_K = 14
_VENDOR_SKETCH_SCHEMA = {
    "company_code": "string",
    "month_start": "date",
    "invoice_count": "bigint",
    "vendor_sketch": "binary",
}


def payment_percentiles(enriched: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of days to pay and USD amount for Paid invoices, per expense type.

    Each estimate is one of the group's n values, with a rank error of at most n / ``accuracy``.
    """
    measures = ("days_to_pay", "invoice_amount_usd")

    def build_summary_expr(measure: str) -> str:
        estimates = (
            f"percentile_approx(double({measure}), array(0.5, 0.9, 0.99), {accuracy})"
        )
        return f"struct(count({measure}) AS value_count, {estimates} AS estimates)"

    percentiles = aliased_columns(
        p50="summary.estimates[0]",
        p90="summary.estimates[1]",
        p99="summary.estimates[2]",
    )
    return (
        enriched.where(IS_PAID)
        .groupBy("expense_type")
        .agg(
            *aliased_columns(
                **{measure: build_summary_expr(measure) for measure in measures}
            )
        )
        .unpivot("expense_type", measures, "measure", "summary")
        .select("expense_type", "measure", "summary.value_count", *percentiles)
        .where("value_count > 0")
    )


def monthly_vendor_sketches(invoices: DataFrame) -> DataFrame:
    """Return the invoice count and a HyperLogLog vendor sketch per company and posting month."""
    # Hash first so that empty vendor numbers are counted; the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(vendor_num), {_VENDOR_SKETCH_LG_CONFIG_K})"
    return (
        invoices.where("vendor_num IS NOT NULL AND posting_date IS NOT NULL")
        .groupBy(
            "company_code", *aliased_columns(month_start=month_start("posting_date"))
        )
        .agg(*aliased_columns(invoice_count="count(*)", vendor_sketch=sketch_expr))
    )


def active_vendors(sketches: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Estimate each company's monthly and trailing distinct vendor counts from sketches only."""
    measures = aliased_columns(
        invoice_count="sum(IF(months_ago = 0, invoice_count, NULL))",
        month_vendors="hll_sketch_estimate(hll_union_agg(IF(months_ago = 0, vendor_sketch, NULL)))",
        trailing_vendors="hll_sketch_estimate(hll_union_agg(vendor_sketch))",
    )
    return (
        derive(sketches, months_ago=f"explode(sequence(0, {trailing_months - 1}))")
        .groupBy(
            "company_code",
            *aliased_columns(month_start="add_months(month_start, months_ago)"),
        )
        .agg(*measures)
        .where("invoice_count IS NOT NULL")
    )


class VendorSketchTable:
    """Persisted monthly vendor sketches that remain queryable after the invoices are archived.

    Sketches are mergeable, so a month can span any number of batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._sketches = BatchLog(spark, folder, _VENDOR_SKETCH_SCHEMA)

    def add(self, batch_id: str, invoices: DataFrame) -> None:
        """Append sketches for invoices with parsed dates, unless ``batch_id`` already exists."""
        self._sketches.append(batch_id, monthly_vendor_sketches(invoices))

    def active_vendors(self, trailing_months: int = 12) -> DataFrame:
        """Estimate each company's monthly and trailing distinct vendor counts over all batches."""
        return active_vendors(self._sketches.read(), trailing_months)


def heavy_vendors(invoices: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return vendors with at least 1 / ``inverse_support`` of all invoices with a non-null vendor.

    The first pass finds heavy-hitter candidates using ``inverse_support`` counters per task, with
    no false negatives. The second counts each candidate and groups all other vendors together, so
    the counts are exact.
    """
    vendor_nums = invoices.select("vendor_num").where("vendor_num IS NOT NULL")
    candidates = (
        vendor_nums.freqItems(["vendor_num"], support=1 / (inverse_support + 1))
        .selectExpr("explode(vendor_num_freqItems) AS vendor_num")
        .transform(derive, candidate="vendor_num")
    )
    return (
        vendor_nums.join(broadcast(candidates), "vendor_num", "left")
        .groupBy(*aliased_columns(vendor_num="candidate"))
        .agg(*aliased_columns(estimated_invoices="count(*)"))
        .transform(derive, total_invoices="sum(estimated_invoices) OVER ()")
        .where(
            f"vendor_num IS NOT NULL AND estimated_invoices * {inverse_support} >= total_invoices"
        )
    )
