WITH standing AS (
    SELECT *, last_day(DATE '2024-01-01' + to_months(unnest(range(18))::INT)) AS month_end
    FROM ($enrich_invoices)
    WHERE status IS DISTINCT FROM 'Voided'
)
SELECT month_end,
    CASE WHEN month_end - due_date > 90 THEN '90+ Days' WHEN month_end - due_date > 60 THEN '61-90 Days'
         WHEN month_end - due_date > 30 THEN '31-60 Days' WHEN month_end > due_date THEN '0-30 Days'
         ELSE 'Current' END AS aging_bucket,
    count(*) AS invoice_count,
    sum(invoice_amount_usd - if(payment_date > month_end, 0, amount_paid_usd))::DECIMAL(28,2) AS balance_usd
FROM standing
WHERE posting_date <= month_end AND invoice_amount > if(payment_date > month_end, 0, amount_paid)
GROUP BY 1, 2
