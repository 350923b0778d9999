SELECT cost_center, count(*) AS overdue_invoices,
    sum(outstanding_amount_usd)::DECIMAL(28,2) AS overdue_exposure_usd,
    round(10 * sum(days_past_due) / count(*)) / 10 AS avg_days_past_due,
    max(days_past_due) AS oldest_days
FROM ($enrich_invoices)
WHERE is_overdue
GROUP BY ALL
