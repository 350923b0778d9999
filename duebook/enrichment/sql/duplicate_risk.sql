SELECT invoice_num, vendor_num, posting_date, invoice_amount, duplicate_risk_flag
FROM ($enrich_invoices)
