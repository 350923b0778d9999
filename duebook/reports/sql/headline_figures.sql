-- The KPIs of a relation named raw: the 27 invoice columns and a snapshot date.
SELECT count(*) AS total_invoices,
    coalesce(sum(invoice_amount_usd), 0)::DECIMAL(28,2) AS total_spend_usd,
    count(*) FILTER (is_overdue) AS overdue_count,
    coalesce(sum(outstanding_amount_usd) FILTER (is_overdue), 0)::DECIMAL(28,2) AS overdue_usd,
    round(10 * sum(days_to_pay) / count(days_to_pay)) / 10 AS avg_days_to_pay,
    count(*) FILTER (is_discount_eligible) AS discount_eligible,
    count(*) FILTER (discount_captured_calc) AS discount_captured,
    count(*) FILTER (discount_missed_calc) AS discount_missed,
    count(*) FILTER (discount_captured_calc) + discount_missed AS discount_matured,
    round(100 * count(*) FILTER (discount_captured_calc) / nullif(discount_matured, 0)) AS discount_capture_rate_pct,
    coalesce(sum(missed_discount_value), 0)::DECIMAL(28,2) AS missed_discount_usd,
    count(*) FILTER (is_po_based) AS po_based,
    count(*) FILTER (first_pass_match) AS first_pass,
    round(100 * first_pass / nullif(po_based, 0)) AS first_pass_rate_pct,
    count(*) FILTER (is_exception) AS exceptions
FROM ($enrichment_rules)
