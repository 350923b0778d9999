SELECT invoice_num, vendor_name, discount_due_date, (discount_due_date - DATE '2025-06-30')::INT AS days_left,
    (round_even(discount_amount::DOUBLE * fx_rate_used * 100, 0)::BIGINT * 0.01)::DECIMAL(18,2) AS discount_usd,
    outstanding_amount_usd AS balance_usd,
    (status IN ('Blocked', 'In Review')) IS TRUE AS is_held
FROM ($enrich_invoices)
WHERE is_discount_eligible AND days_left >= 0 AND outstanding_amount > 0 AND coalesce(status, '') NOT IN ('Paid', 'Voided')
