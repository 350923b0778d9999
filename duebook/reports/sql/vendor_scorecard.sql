WITH invoices AS (SELECT * FROM ($enrich_invoices) WHERE vendor_num IS NOT NULL),
scores AS (
    SELECT vendor_num, count(*) AS invoice_count,
        coalesce(sum(invoice_amount_usd), 0)::DECIMAL(28,2) AS spend_usd,
        rank() OVER (ORDER BY spend_usd DESC) AS spend_rank,
        coalesce(sum(outstanding_amount_usd) FILTER (is_overdue), 0)::DECIMAL(28,2) AS overdue_usd,
        round(1000 * count(*) FILTER (status = 'Paid' AND NOT late_payment_flag)
            / nullif(count(*) FILTER (status = 'Paid'), 0)) / 10 AS on_time_rate_pct,
        round(1000 * count(*) FILTER (discount_captured_calc)
            / nullif(sum(discount_captured_calc::INT + discount_missed_calc::INT), 0)) / 10 AS discount_capture_rate_pct,
        round(1000 * count(*) FILTER (first_pass_match) / nullif(count(*) FILTER (is_po_based), 0)) / 10 AS first_pass_rate_pct
    FROM invoices
    GROUP BY vendor_num
), issues AS (
    SELECT vendor_num, issue_type AS top_issue
    FROM invoices
    WHERE is_exception
    GROUP BY vendor_num, issue_type
    QUALIFY row_number() OVER (PARTITION BY vendor_num ORDER BY count(*) DESC, issue_type) = 1
)
SELECT vendor_num, vendor_name, scores.* EXCLUDE (vendor_num), top_issue
FROM scores LEFT JOIN issues USING (vendor_num) LEFT JOIN ap_vendor_master USING (vendor_num)
