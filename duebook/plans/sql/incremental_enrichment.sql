WITH raw AS (SELECT * EXCLUDE (last_update_id), DATE '2025-08-31' AS snapshot FROM ($merge_invoice_updates))
SELECT invoice_num, vendor_num, status, posting_date, outstanding_amount_usd, aging_bucket,
    duplicate_risk_flag, issue_type, urgency_level
FROM ($enrichment_rules)
