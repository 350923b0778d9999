"""Ratio expressions with exact half-away-from-zero rounding. A zero denominator yields null."""


def _rounded_ratio(
    numerator: str, denominator: str, places: int, scale: int = 1
) -> str:
    # Use integer division with one extra digit, which determines the rounding direction.
    # A floating-point quotient could fall on either side of an exact half.
    precision_factor = 10 ** (places + 1)
    scaled_quotient = f"CAST({numerator} AS decimal(30,2)) * {scale * precision_factor} div nullif({denominator}, 0)"
    return f"(round({scaled_quotient}, -1) / {precision_factor}D)"


def percentage(numerator: str, denominator: str, places: int = 1) -> str:
    """Return one count or amount as a percentage of another."""
    return _rounded_ratio(numerator, denominator, places, scale=100)


def ratio(numerator: str, denominator: str, places: int = 1) -> str:
    """Divide one count or amount by another."""
    return _rounded_ratio(numerator, denominator, places)


def mean(value: str, places: int = 1) -> str:
    """Return the mean of a group's non-null integers or amounts."""
    return ratio(f"sum({value})", f"count({value})", places)
