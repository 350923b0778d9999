"""A ledger that exposes its invoices at each enrichment stage."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from duebook.enrichment import rules
from duebook.enrichment.enrich import enrich_invoices
from duebook.settings import DEFAULT_SETTINGS, Settings
from duebook.sources.ledger import Ledger


@dataclass(frozen=True)
class EnrichedLedger(Ledger):
    """Lets callers compute only the stage they need. Only ``enriched`` requires a shuffle."""

    settings: Settings = DEFAULT_SETTINGS

    @property
    def dated(self) -> DataFrame:
        """Invoices with parsed dates."""
        return rules.parse_dates(self.invoices, self.settings)

    @property
    def timed(self) -> DataFrame:
        """The ``dated`` invoices with payment timing columns."""
        return rules.add_payment_timing(self.dated)

    @property
    def converted(self) -> DataFrame:
        """The ``dated`` invoices with amounts converted to USD."""
        return rules.convert_to_usd(self.dated, self.settings)

    @property
    def aged(self) -> DataFrame:
        """The ``converted`` invoices with balance and aging columns."""
        return rules.age_balances(self.converted, self.settings)

    @property
    def assessed(self) -> DataFrame:
        """The ``aged`` invoices with discount outcome columns."""
        return rules.assess_discounts(self.aged, self.settings)

    @property
    def enriched(self) -> DataFrame:
        """Invoices with all 30 derived columns."""
        return enrich_invoices(self.invoices, self.settings)
