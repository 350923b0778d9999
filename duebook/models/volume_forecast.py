"""Daily invoice volume forecasts per company."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from duebook.functions.expressions import derive, literal, aliased_columns
from duebook.sources.scratch import materialize

BASELINE_DAYS = 28

_LEVEL_DAYS = 56
_CLOSING_DAYS = 3
_DAY_TYPE = f"weekday(day) + IF(datediff(last_day(day), day) < {_CLOSING_DAYS}, 7, 0)"


def forecast_invoice_volume(
    invoices: DataFrame, start_date: date, days: int
) -> DataFrame:
    """Forecast each company's volume for ``days`` days, using only postings before ``start_date``.

    The result also includes the actual count, where available, and a trailing 28-day mean baseline.

    The forecast is the company's level over the last eight weeks times a seasonal weight for the
    day type: its weekday and whether it is one of the month's last three days. Weights are pooled
    over the full history of all companies, which stabilises small ones. Requires parsed dates.
    """
    start = literal(start_date)
    daily_counts = materialize(
        invoices.where("posting_date IS NOT NULL")
        .groupBy("company_code", *aliased_columns(day="posting_date"))
        .agg(*aliased_columns(invoices="count(*)"))
    )
    date_spine = (
        daily_counts.where(f"day < {start}")
        .groupBy("company_code")
        .agg(*aliased_columns(first_posted="min(day)"))
        .transform(
            derive,
            ahead=f"explode(sequence(datediff(first_posted, {start}), {days - 1}))",
        )
        .selectExpr(
            "company_code", f"date_add({start}, ahead) AS day", "ahead", "first_posted"
        )
    )
    time_series = (
        date_spine.unionByName(daily_counts, allowMissingColumns=True)
        .groupBy("company_code", "day")
        .agg(
            *aliased_columns(
                ahead="max(ahead)",
                is_active="day >= max(first_posted)",
                invoices="coalesce(sum(invoices), 0)",
            )
        )
        .where("ahead IS NOT NULL")
        .transform(derive, kind=_DAY_TYPE)
    )
    # There are 14 day types. Unobserved types fall back to the mean weight of the others.
    weights = (
        time_series.groupBy("kind")
        .agg(
            *aliased_columns(
                observed="avg(IF(ahead < 0 AND is_active, invoices, NULL))"
            )
        )
        .selectExpr("kind", "coalesce(observed, avg(observed) OVER ()) AS weight")
    )

    def trailing_sum(column: str, lookback_days: int) -> str:
        in_period = f"is_active AND ahead BETWEEN -{lookback_days} AND -1"
        return f"sum(IF({in_period}, {column}, 0)) OVER (PARTITION BY company_code)"

    level = f"try_divide({trailing_sum('invoices', _LEVEL_DAYS)}, {trailing_sum('weight', _LEVEL_DAYS)})"
    output_columns = aliased_columns(
        forecast_date="day",
        actual_invoices="invoices",
        baseline_invoices=f"{trailing_sum('invoices', BASELINE_DAYS)} / {BASELINE_DAYS}",
        forecast_invoices=f"coalesce({level} * weight, 0)",
    )
    forecasts = time_series.join(broadcast(weights), "kind").select(
        "company_code", *output_columns
    )
    return forecasts.where(f"forecast_date >= {start}")
