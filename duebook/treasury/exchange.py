"""FX gains and losses at market rates. Each function takes invoices with parsed dates.

Missing daily rates are forward-filled per currency, with no staleness limit. Invoices without a
rate are counted but not valued. Gains are reported as negative losses.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.enrichment.rules import IS_UNSETTLED, NOT_VOIDED
from duebook.functions.dates import month_start
from duebook.functions.expressions import derive, literal, aliased_columns
from duebook.functions.money import cast_to_total, total
from duebook.operators.grouping import join_lookup
from duebook.settings import REPORTING_DATE

_IS_FOREIGN = "currency != 'USD'"


def fx_revaluation(
    invoices: DataFrame, market_rates: DataFrame, snapshot: date = REPORTING_DATE
) -> DataFrame:
    """Compare unpaid foreign-currency balances at their posting-date and snapshot-date rates."""
    closing_rates = (
        market_rates.where(
            f"rate_to_usd IS NOT NULL AND rate_date <= {literal(snapshot)}"
        )
        .groupBy("currency")
        .agg(*aliased_columns(later_rate="max_by(rate_to_usd, rate_date)"))
    )
    unpaid = invoices.where(f"{IS_UNSETTLED} AND {_IS_FOREIGN}")
    with_booked_rate = with_market_rate(
        unpaid, market_rates, day="posting_date", name="booked_rate"
    )
    with_rates = join_lookup(with_booked_rate, closing_rates, ["currency"], "left")
    losses = _aggregate_fx_losses(
        with_rates, "invoice_amount - amount_paid", "company_code", "currency"
    )
    return losses.withColumnsRenamed(
        {"later_usd": "closing_usd", "loss": "unrealised_loss_usd"}
    )


def realised_fx_results(invoices: DataFrame, market_rates: DataFrame) -> DataFrame:
    """Compare foreign-currency payments at posting-date and payment-date rates, by payment month."""
    is_foreign_payment = f"{_IS_FOREIGN} AND {NOT_VOIDED} AND amount_paid != 0 AND payment_date IS NOT NULL"
    with_rates = (
        derive(
            invoices.where(is_foreign_payment), month_start=month_start("payment_date")
        )
        .transform(
            with_market_rate, market_rates, day="posting_date", name="booked_rate"
        )
        .transform(
            with_market_rate, market_rates, day="payment_date", name="later_rate"
        )
    )
    losses = _aggregate_fx_losses(
        with_rates, "amount_paid", "company_code", "currency", "month_start"
    )
    return losses.withColumnsRenamed(
        {"later_usd": "settled_usd", "loss": "realised_loss_usd"}
    )


def with_market_rate(
    rows: DataFrame, market_rates: DataFrame, day: str, name: str
) -> DataFrame:
    """Add column ``name`` with the rate for each row's currency as of the date in column ``day``.

    Rates are first forward-filled to one row per day, so the lookup is an equi-join.
    """
    quotes = market_rates.where("rate_to_usd IS NOT NULL")
    max_rate_date = quotes.agg(F.max("rate_date")).scalar()
    next_rate_date = "lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date)"
    daily_rates = (
        quotes.withColumn("last_quoted", max_rate_date)
        .transform(derive, valid_to=f"coalesce({next_rate_date} - 1, last_quoted)")
        .transform(
            derive, _day="explode(sequence(unix_date(rate_date), unix_date(valid_to)))"
        )
        .select("currency", "_day", *aliased_columns(**{name: "rate_to_usd"}))
    )
    with_date_key = derive(
        rows.withColumn("_day", max_rate_date),
        _day=f"unix_date(IF({day} > _day, _day, {day}))",
    )
    return join_lookup(with_date_key, daily_rates, ["currency", "_day"], "left").drop(
        "_day"
    )


def _aggregate_fx_losses(
    with_rates: DataFrame, amount: str, *group_keys: str
) -> DataFrame:
    """Sum ``amount`` converted at ``booked_rate`` and at ``later_rate``, rounding each row first."""
    has_rates = "(booked_rate IS NOT NULL AND later_rate IS NOT NULL)"
    aggregations = aliased_columns(
        invoice_count="count(*)",
        unrated_count=f"count_if(NOT {has_rates})",
        booked_usd=total(f"round(({amount}) * booked_rate, 2)", where=has_rates),
        later_usd=total(f"round(({amount}) * later_rate, 2)", where=has_rates),
    )
    return derive(
        with_rates.groupBy(*group_keys).agg(*aggregations),
        loss=cast_to_total("later_usd - booked_usd"),
    )
