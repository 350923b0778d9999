SELECT aging_bucket, count(*) AS invoice_count, sum(outstanding_amount_usd)::DECIMAL(28,2) AS balance_usd
FROM ($enrich_invoices)
WHERE outstanding_amount > 0 AND status IS DISTINCT FROM 'Voided'
GROUP BY ALL
