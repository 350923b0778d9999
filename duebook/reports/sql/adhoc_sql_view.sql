SELECT gl_account, posting_month_label, count(*) AS overdue_invoices,
    sum(outstanding_amount_usd)::DECIMAL(28,2) AS overdue_usd,
    count(*) FILTER (duplicate_risk_flag) AS duplicate_risks
FROM ($enrich_invoices)
WHERE is_overdue
GROUP BY ALL
