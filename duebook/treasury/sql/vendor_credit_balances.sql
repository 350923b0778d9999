WITH accounts AS (
    SELECT company_code, vendor_num, currency,
        sum(if(invoice_amount < 0, greatest(amount_paid - invoice_amount, 0), 0))::DECIMAL(28,2) AS credit_notes,
        sum(if(invoice_amount >= 0, greatest(amount_paid - invoice_amount, 0), 0))::DECIMAL(28,2) AS overpayments,
        sum(greatest(invoice_amount - amount_paid, 0))::DECIMAL(28,2) AS open_debts
    FROM ($billing_documents)
    WHERE vendor_num IS NOT NULL
    GROUP BY ALL
)
SELECT *, least(credit_notes + overpayments, open_debts)::DECIMAL(28,2) AS offset_amount,
    (credit_notes + overpayments - offset_amount)::DECIMAL(28,2) AS refund_due
FROM accounts
WHERE credit_notes + overpayments > 0
