WITH bank AS (
    SELECT invoice_num, currency, count(*) FILTER (amount > 0) AS payment_count,
        sum(amount)::DECIMAL(28,2) AS bank_paid, min(paid_at) FILTER (amount > 0) AS first_paid_at
    FROM (SELECT DISTINCT * FROM ap_payments)
    GROUP BY ALL
    HAVING payment_count > count(DISTINCT amount) FILTER (amount > 0)
), bills AS (
    SELECT invoice_num, currency, coalesce(sum(invoice_amount), 0)::DECIMAL(28,2) AS billed
    FROM (SELECT DISTINCT invoice_num, currency, invoice_amount FROM ap_invoices)
    GROUP BY ALL
)
SELECT *, (bank_paid - billed)::DECIMAL(28,2) AS recoverable
FROM bills JOIN bank USING (invoice_num, currency)
WHERE bank_paid > billed
