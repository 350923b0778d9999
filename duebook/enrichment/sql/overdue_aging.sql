SELECT invoice_num, outstanding_amount, outstanding_amount_usd, is_overdue, days_past_due,
    aging_bucket, days_open_as_of_snapshot
FROM ($enrich_invoices)
