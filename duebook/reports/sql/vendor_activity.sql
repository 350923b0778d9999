SELECT vendor_name, count(*) AS invoice_count,
    sum(invoice_amount_usd)::DECIMAL(28,2) AS spend_usd,
    sum(amount_paid_usd)::DECIMAL(28,2) AS paid_usd,
    sum(outstanding_amount_usd)::DECIMAL(28,2) AS outstanding_usd,
    count(*) FILTER (is_exception) AS exception_count
FROM ($enrich_invoices)
GROUP BY ALL
