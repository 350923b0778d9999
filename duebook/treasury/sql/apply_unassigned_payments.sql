WITH credits AS (
    SELECT *, sum(amount) OVER (PARTITION BY vendor_num, currency ORDER BY paid_at, payment_id) AS paid_through
    FROM (SELECT DISTINCT * FROM ap_payments)
    WHERE invoice_num IS NULL AND amount > 0 AND paid_at < TIMESTAMP '2025-07-01'
), debts AS (
    SELECT vendor_num, currency, invoice_num, max(outstanding_amount) AS owed,
        sum(max(outstanding_amount)) OVER (
            PARTITION BY vendor_num, currency ORDER BY min(due_date) NULLS LAST, invoice_num) AS owed_through
    FROM ($enrich_invoices)
    WHERE outstanding_amount > 0 AND status IS DISTINCT FROM 'Voided' AND invoice_num IS NOT NULL
    GROUP BY vendor_num, currency, invoice_num
)
SELECT payment_id, debts.invoice_num, vendor_num, currency,
    (least(paid_through, owed_through) - greatest(paid_through - amount, owed_through - owed))::DECIMAL(18,2) AS applied_amount,
    greatest(owed_through - paid_through, 0)::DECIMAL(18,2) AS balance_after
FROM credits JOIN debts USING (vendor_num, currency)
WHERE applied_amount > 0
