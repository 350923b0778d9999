WITH written (table_name, row_count, control) AS (
    SELECT 'kpi_summary', count(*), sum(total_spend_usd) FROM ($kpi_summary)
    UNION ALL SELECT 'currency_mix', count(*), sum(invoice_count)::BIGINT FROM ($currency_mix)
    UNION ALL SELECT 'monthly_invoice_volume', count(*), sum(spend_usd) FROM ($monthly_invoice_volume)
    UNION ALL SELECT 'vendor_activity', count(*), sum(exception_count)::BIGINT FROM ($vendor_activity)
    UNION ALL SELECT 'aging_summary', count(*), sum(balance_usd) FROM ($aging_summary)
    UNION ALL SELECT 'payment_status_summary', count(*), sum(spend_usd) FROM ($payment_status_summary)
    UNION ALL SELECT 'overdue_exposure', count(*), sum(total_overdue_usd) FROM ($overdue_exposure)
    UNION ALL SELECT 'on_time_performance', count(*), sum(on_time)::BIGINT FROM ($on_time_performance)
    UNION ALL SELECT 'review_blocked_monitor', count(*), sum(balance_usd) FROM ($review_blocked_monitor)
)
SELECT table_name, row_count, coalesce(control, 0)::DECIMAL(28,2) AS control_total FROM written
