WITH entries AS (
    SELECT vendor_num, currency, posting_date AS entry_date, 'invoice' AS entry_type, invoice_num,
        NULL::BIGINT AS payment_id, invoice_amount AS amount
    FROM ($enrich_invoices)
    WHERE invoice_num IS NOT NULL AND invoice_amount IS NOT NULL AND status IS DISTINCT FROM 'Voided'
    UNION
    SELECT vendor_num, currency, paid_at::DATE, 'payment', invoice_num, payment_id, -amount FROM ap_payments
)
SELECT vendor_num, currency, row_number() OVER in_order AS line_no, entry_date, entry_type, invoice_num,
    payment_id, amount, (sum(amount) OVER in_order)::DECIMAL(28,2) AS balance
FROM entries
WHERE vendor_num IS NOT NULL AND currency IS NOT NULL AND entry_date <= DATE '2025-06-30'
WINDOW in_order AS (PARTITION BY vendor_num, currency ORDER BY entry_date, payment_id NULLS FIRST, invoice_num, amount)
