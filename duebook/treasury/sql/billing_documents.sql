SELECT * FROM ap_invoices
WHERE status IS DISTINCT FROM 'Voided'
QUALIFY row_number() OVER (
    PARTITION BY company_code, vendor_num, currency, invoice_amount, invoice_num, if(invoice_num IS NULL, invoice_reference, NULL)
    ORDER BY abs(amount_paid) DESC NULLS LAST, amount_paid, po_number DESC NULLS LAST) = 1
