"""Accounts-payable analytics on Apache Spark."""

from duebook.enrichment.enrich import enrich_invoices, enrich_rows
from duebook.enrichment.ledger import EnrichedLedger
from duebook.settings import Settings
from duebook.sources.ledger import Ledger

__all__ = ["EnrichedLedger", "Ledger", "Settings", "enrich_invoices", "enrich_rows"]
