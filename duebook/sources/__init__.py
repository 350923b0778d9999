"""I/O for ledger tables, CSV exports and job working directories."""
