SELECT date_trunc('month', posting_date)::DATE AS month_start, posting_month_label,
    count(*) AS invoice_count, sum(invoice_amount_usd)::DECIMAL(28,2) AS spend_usd
FROM ($enrich_invoices)
GROUP BY ALL
