SELECT vendor_name,
    coalesce(sum(outstanding_amount_usd) FILTER (days_past_due <= 30), 0)::DECIMAL(28,2) AS days_0_30_usd,
    coalesce(sum(outstanding_amount_usd) FILTER (days_past_due BETWEEN 31 AND 60), 0)::DECIMAL(28,2) AS days_31_60_usd,
    coalesce(sum(outstanding_amount_usd) FILTER (days_past_due BETWEEN 61 AND 90), 0)::DECIMAL(28,2) AS days_61_90_usd,
    coalesce(sum(outstanding_amount_usd) FILTER (days_past_due > 90), 0)::DECIMAL(28,2) AS days_over_90_usd,
    (days_0_30_usd + days_31_60_usd + days_61_90_usd + days_over_90_usd)::DECIMAL(28,2) AS total_overdue_usd
FROM ($enrich_invoices)
WHERE is_overdue
GROUP BY vendor_name
