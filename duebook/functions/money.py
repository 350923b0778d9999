"""Money expressions. Amounts are decimals, so totals do not depend on partitioning."""

from collections.abc import Mapping

from duebook.functions.expressions import first_match, literal
from duebook.schema import MONEY_TYPE, MONEY_TOTAL_TYPE


def reporting_rate(currency: str, rates: Mapping[str, float]) -> str:
    """Look up USD per currency unit, returning 1 for an unknown code and null for a null code."""
    rate_cases = [
        (f"{currency} = {literal(code)}", literal(float(rates[code]))) for code in rates
    ]
    return first_match([*rate_cases, (f"{currency} IS NOT NULL", "1D")])


def to_usd(amount: str, rate: str) -> str:
    """Convert an amount to USD: multiply in double precision, then round half-even to cents.

    Decimal arithmetic, ``round`` and ``bround`` each differ from this by a cent for some amounts.
    """
    cents = f"bigint(rint(double({amount}) * {rate} * 100))"
    return f"CAST(CAST({cents} AS decimal(18,0)) * 0.01 AS {MONEY_TYPE})"


def balance(billed: str, paid: str) -> str:
    """Return the outstanding balance, floored at 0, or null if either amount is null."""
    return f"CAST(IF({billed} < {paid}, 0, {billed} - {paid}) AS {MONEY_TYPE})"


def cast_to_total(amount: str) -> str:
    """Cast an amount to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return f"CAST(coalesce({amount}, 0) AS {MONEY_TOTAL_TYPE})"


def total(amount: str, where: str | None = None) -> str:
    """Sum the amounts, optionally filtered by ``where``. Return 0 if there are no values to sum."""
    return cast_to_total(
        f"sum(IF({where}, {amount}, NULL))" if where else f"sum({amount})"
    )
