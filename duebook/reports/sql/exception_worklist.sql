SELECT company_code, cost_center,
    (row_number() OVER (PARTITION BY company_code, cost_center
        ORDER BY urgency_sort, outstanding_amount_usd DESC NULLS LAST, invoice_num NULLS LAST, issue_type))::INT AS place,
    invoice_num, issue_type, urgency_level, outstanding_amount_usd AS balance_usd
FROM ($enrich_invoices)
WHERE is_exception AND outstanding_amount > 0 AND status IS DISTINCT FROM 'Voided'
QUALIFY place <= 25
