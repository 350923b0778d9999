WITH weeks AS (
    SELECT company_code, currency,
        if(due_date <= DATE '2025-06-30', 0, ceil((due_date - DATE '2025-06-30') / 7))::INT AS week_no,
        count(*) AS invoice_count,
        sum(if(status IN ('Blocked', 'In Review'), 0, outstanding_amount))::DECIMAL(28,2) AS payable_amount,
        sum(if(status IN ('Blocked', 'In Review'), outstanding_amount, 0))::DECIMAL(28,2) AS held_amount
    FROM ($enrich_invoices)
    WHERE outstanding_amount > 0 AND status IS DISTINCT FROM 'Voided'
    GROUP BY ALL
)
SELECT *,
    (sum(payable_amount) OVER (PARTITION BY company_code, currency ORDER BY week_no NULLS LAST))::DECIMAL(28,2) AS cumulative_payable
FROM weeks
