"""Enrichment of raw invoices with 30 derived columns, computed as of a snapshot date."""
