"""Structured Streaming jobs for incoming invoices, changes and payments."""
