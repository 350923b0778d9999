WITH standing AS (
    SELECT company_code, posting_date AS added_on, coalesce(payment_date, posting_date) AS paid_on,
        coalesce(invoice_amount_usd, 0) AS added, coalesce(amount_paid_usd, 0) AS paid,
        (DATE '2024-01-01' + to_months(unnest(range(18))::INT))::DATE AS month_start
    FROM ($enrich_invoices)
    WHERE status IS DISTINCT FROM 'Voided' AND posting_date IS NOT NULL
)
SELECT company_code, month_start,
    sum(if(added_on < month_start, added, 0) - if(paid_on < month_start, paid, 0))::DECIMAL(28,2) AS opening_usd,
    sum(if(last_day(added_on) = last_day(month_start), added, 0))::DECIMAL(28,2) AS invoiced_usd,
    sum(if(last_day(paid_on) = last_day(month_start), paid, 0))::DECIMAL(28,2) AS paid_usd,
    (opening_usd + invoiced_usd - paid_usd)::DECIMAL(28,2) AS closing_usd,
    if(invoiced_usd > 0, closing_usd::DOUBLE / invoiced_usd::DOUBLE * day(last_day(month_start)), NULL) AS days_payable
FROM standing
GROUP BY company_code, month_start
