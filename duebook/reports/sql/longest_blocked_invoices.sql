SELECT invoice_num, vendor_name, expense_type, invoice_amount_usd AS amount_usd, posting_date AS posted,
    if(invoice_amount > amount_paid, DATE '2025-06-30' - posting_date, NULL)::INT AS days_blocked,
    CASE WHEN blocked_over_30_days THEN 'Red' WHEN discount_missed_calc THEN 'Amber'
         WHEN duplicate_risk_flag THEN 'Yellow' ELSE 'Red' END AS urgency
FROM ($enrich_invoices)
WHERE status = 'Blocked'
