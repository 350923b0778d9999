WITH ledger AS (
    SELECT invoice_num, max(coalesce(amount_paid, 0)) AS ledger_paid FROM ap_invoices GROUP BY ALL
), bank AS (
    SELECT invoice_num, sum(amount) AS cleared, count(*) AS payments
    FROM (SELECT DISTINCT * FROM ap_payments WHERE paid_at < TIMESTAMP '2025-07-01')
    GROUP BY ALL
)
SELECT invoice_num, ledger_paid, coalesce(cleared, 0)::DECIMAL(28,2) AS bank_paid, coalesce(payments, 0) AS payment_count,
    (bank_paid - coalesce(ledger_paid, 0))::DECIMAL(28,2) AS difference,
    CASE WHEN ledger_paid IS NULL THEN 'not_in_ledger' WHEN payment_count = 0 THEN 'not_at_bank'
         WHEN difference > 0 THEN 'bank_higher' ELSE 'bank_lower' END AS outcome
FROM ledger FULL JOIN bank USING (invoice_num)
WHERE invoice_num IS NOT NULL AND (ledger_paid IS NULL OR difference <> 0)
