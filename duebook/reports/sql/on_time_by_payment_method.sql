SELECT payment_method, count(*) AS total_invoices,
    count(*) FILTER (NOT late_payment_flag) AS on_time,
    count(*) FILTER (late_payment_flag) AS late,
    round(1000 * on_time / total_invoices) / 10 AS on_time_rate_pct,
    round(10 * sum(days_to_pay) / count(days_to_pay)) / 10 AS avg_days_to_pay
FROM ($enrich_invoices)
WHERE status = 'Paid' AND length(payment_method) > 0
GROUP BY payment_method
