SELECT invoice_num, blocked_over_30_days, in_review_over_15_days, is_exception, issue_type,
    urgency_level, urgency_sort
FROM ($enrich_invoices)
