SELECT vendor_name, count(*) AS total_paid, count(*) FILTER (late_payment_flag) AS paid_late,
    (2000 * paid_late + total_paid) // (2 * total_paid) / 10 AS late_rate_pct,
    round(10 * sum(days_to_pay) / count(days_to_pay)) / 10 AS avg_days_to_pay
FROM ($enrich_invoices)
WHERE status = 'Paid'
GROUP BY vendor_name
HAVING bool_or(late_payment_flag)
