WITH bills AS (
    SELECT vendor_num, company_code, invoice_date, invoice_num, max(invoice_amount_usd) AS amount
    FROM ($enrich_invoices)
    WHERE invoice_amount_usd > 0 AND invoice_amount_usd < 10000 AND status IS DISTINCT FROM 'Voided'
        AND vendor_num IS NOT NULL AND invoice_date IS NOT NULL AND invoice_num IS NOT NULL
    GROUP BY ALL
)
SELECT vendor_num, company_code, invoice_date, count(*) AS invoice_count,
    sum(amount)::DECIMAL(28,2) AS total_usd, max(amount) AS largest_usd,
    min(invoice_num) AS first_invoice_num, max(invoice_num) AS last_invoice_num
FROM bills
GROUP BY ALL
HAVING total_usd >= 10000
