WITH standing AS (
    SELECT *, last_day(unnest(range(date_trunc('month', invoice_date), TIMESTAMP '2025-06-30', INTERVAL 1 MONTH))) AS month_end
    FROM ($enrich_invoices)
    WHERE status IS DISTINCT FROM 'Voided'
)
SELECT company_code, month_end, count(*) AS invoice_count,
    coalesce(sum(invoice_amount_usd), 0)::DECIMAL(28,2) AS unposted_usd,
    round(10 * sum(posting_date - month_end) / count(*)) / 10 AS avg_days_until_posted
FROM standing
WHERE posting_date > month_end
GROUP BY ALL
