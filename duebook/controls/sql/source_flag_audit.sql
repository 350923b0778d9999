WITH invoices AS ($enrich_invoices)
SELECT invoice_num, status, 'open_but_overdue' AS finding FROM invoices WHERE status = 'Open' AND is_overdue
UNION ALL SELECT invoice_num, status, 'marked_overdue_wrongly' FROM invoices WHERE status = 'Overdue' AND NOT is_overdue
UNION ALL SELECT invoice_num, status, 'paid_with_balance' FROM invoices WHERE status = 'Paid' AND outstanding_amount > 0
UNION ALL SELECT invoice_num, status, 'paid_without_date' FROM invoices WHERE status = 'Paid' AND payment_date IS NULL
UNION ALL SELECT invoice_num, status, 'overpaid' FROM invoices WHERE amount_paid > 0 AND amount_paid > invoice_amount
UNION ALL SELECT invoice_num, status, 'capture_claimed_wrongly' FROM invoices WHERE discount_captured > discount_captured_calc
UNION ALL SELECT invoice_num, status, 'capture_denied_wrongly' FROM invoices WHERE discount_captured < discount_captured_calc
