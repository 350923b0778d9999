SELECT (3 - grouping(company_code) - grouping(cost_center) - grouping(expense_type))::INT AS depth,
    company_code, cost_center, expense_type,
    count(*) AS invoice_count, count(DISTINCT vendor_num) AS vendor_count,
    coalesce(sum(invoice_amount_usd), 0)::DECIMAL(28,2) AS spend_usd,
    coalesce(sum(outstanding_amount_usd) FILTER (is_overdue), 0)::DECIMAL(28,2) AS overdue_usd
FROM ($enrich_invoices)
GROUP BY ROLLUP (company_code, cost_center, expense_type)
