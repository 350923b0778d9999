WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT invoice_num, company_code, due_date, outstanding_amount_usd AS balance_usd,
        row_number() OVER (PARTITION BY company_code ORDER BY due_date, invoice_num) AS turn
    FROM ($enrich_invoices)
    WHERE outstanding_amount_usd > 0 AND due_date < DATE '2025-06-30'
        AND coalesce(status, '') NOT IN ('Paid', 'Voided', 'Blocked', 'In Review')
        AND invoice_num IN (SELECT invoice_num FROM ap_invoices GROUP BY ALL HAVING count(*) = 1)
), turns AS (
    SELECT company_code, 0::BIGINT AS turn, false AS is_selected,
        ((sum(balance_usd) * 100)::BIGINT // 4 * 0.01)::DECIMAL(28,2) AS budget_left_usd
    FROM candidates
    GROUP BY company_code
    UNION ALL
    SELECT c.company_code, c.turn, balance_usd <= budget_left_usd,
        budget_left_usd - if(balance_usd <= budget_left_usd, balance_usd, 0)
    FROM turns t JOIN candidates c ON c.company_code IS NOT DISTINCT FROM t.company_code AND c.turn = t.turn + 1
)
SELECT c.* EXCLUDE (turn), is_selected, budget_left_usd
FROM candidates c JOIN turns t ON c.company_code IS NOT DISTINCT FROM t.company_code AND c.turn = t.turn
