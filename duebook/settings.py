"""Business parameters for a reporting run."""

import math
from calendar import monthrange
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

ISO_DATE_FORMAT = "yyyy-MM-dd"

# Default reporting date and its fixed exchange rates, in USD per currency unit.
REPORTING_DATE = date(2025, 6, 30)
REPORTING_RATES = {"USD": 1.0, "EUR": 1.0721, "MXN": 0.0572}

# Queries that include the change feed report as of month end, this many months after the snapshot.
FOLLOW_UP_MONTHS = 2


@dataclass(frozen=True)
class Settings:
    """Configuration for a reporting run.

    Attributes:
        snapshot: As-of date for aging balances. This is not a point-in-time filter: postings and
            payments dated after it are still included.
        rates: USD per currency unit, keyed by currency code. Codes must match exactly.
        date_format: Spark datetime pattern used for dates in the export.
    """

    snapshot: date = REPORTING_DATE
    rates: Mapping[str, float] = field(default_factory=REPORTING_RATES.copy)
    date_format: str = ISO_DATE_FORMAT

    def __post_init__(self):
        if invalid_codes := [
            code for code, rate in self.rates.items() if not 0 < rate < math.inf
        ]:
            raise ValueError(
                f"These rates are not positive numbers: {', '.join(invalid_codes)}"
            )

    def at(self, snapshot: date) -> Self:
        """Return a copy of these settings with the given snapshot date."""
        return replace(self, snapshot=snapshot)

    def month_end(self, month_offset: int = 0) -> date:
        """Return the month end ``month_offset`` months after the snapshot (before, if negative)."""
        year, month = divmod(
            self.snapshot.year * 12 + self.snapshot.month - 1 + month_offset, 12
        )
        return date(year, month + 1, monthrange(year, month + 1)[1])


DEFAULT_SETTINGS = Settings()
