SELECT invoice_num, currency, invoice_amount, amount_paid, fx_rate_used, invoice_amount_usd, amount_paid_usd
FROM ($enrich_invoices)
