SELECT issue_type, urgency_level AS urgency, count(*) AS invoice_count,
    sum(outstanding_amount_usd)::DECIMAL(28,2) AS total_exposure_usd,
    round(10 * sum(days_open_as_of_snapshot) / count(days_open_as_of_snapshot)) / 10 AS avg_days_open
FROM ($enrich_invoices)
WHERE is_exception
GROUP BY ALL
