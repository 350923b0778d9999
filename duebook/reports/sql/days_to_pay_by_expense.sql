SELECT expense_type, count(days_to_pay) AS paid_invoices,
    round(10 * sum(days_to_pay) / count(days_to_pay)) / 10 AS avg_days_to_pay,
    min(days_to_pay) AS fastest, max(days_to_pay) AS slowest
FROM ($enrich_invoices)
WHERE status = 'Paid'
GROUP BY ALL
HAVING paid_invoices > 0
