SELECT invoice_num, invoice_date, posting_date, due_date, payment_date, discount_due_date,
    posting_month_num, posting_month_name, posting_month_label
FROM ($enrich_invoices)
