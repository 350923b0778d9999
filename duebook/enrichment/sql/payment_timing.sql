SELECT invoice_num, status, days_to_pay, late_payment_flag
FROM ($enrich_invoices)
