SELECT status, count(*) AS invoice_count,
    sum(invoice_amount_usd)::DECIMAL(28,2) AS spend_usd,
    sum(outstanding_amount_usd)::DECIMAL(28,2) AS balance_usd
FROM ($enrich_invoices)
GROUP BY ALL
