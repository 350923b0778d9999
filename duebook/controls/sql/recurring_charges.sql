WITH postings AS (
    SELECT *, year(posting_date) * 12 + month(posting_date) AS month
    FROM ($enrich_invoices)
    WHERE invoice_num IS NOT NULL AND vendor_num IS NOT NULL AND currency IS NOT NULL
        AND posting_date IS NOT NULL AND invoice_amount > 0 AND status IS DISTINCT FROM 'Voided'
), numbered AS (
    SELECT *,
        month - dense_rank() OVER (PARTITION BY vendor_num, currency, invoice_amount ORDER BY month) AS series,
        count(DISTINCT invoice_num) OVER (PARTITION BY vendor_num, currency, invoice_amount, month) AS in_month
    FROM postings
)
SELECT vendor_num, currency, invoice_amount, min(posting_date) AS first_posted, max(posting_date) AS last_posted,
    count(DISTINCT month)::INT AS month_count, count(DISTINCT invoice_num) AS invoice_count,
    (count(DISTINCT month) FILTER (in_month > 1))::INT AS doubled_months,
    count(DISTINCT invoice_num) FILTER (duplicate_risk_flag) AS flagged_invoices,
    max(posting_date) >= DATE '2025-05-01' AS is_running
FROM numbered
GROUP BY vendor_num, currency, invoice_amount, series
HAVING month_count >= 3
