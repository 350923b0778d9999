WITH waits AS (
    SELECT payment_terms, (status = 'Paid' AND payment_date <= DATE '2025-06-30') IS TRUE AS settled,
        if(settled, greatest(payment_date - posting_date, 0), DATE '2025-06-30' - posting_date)::INT AS duration_days
    FROM ($enrich_invoices)
    WHERE posting_date <= DATE '2025-06-30' AND status IS DISTINCT FROM 'Voided'
        AND (status = 'Paid' AND payment_date IS NULL) IS NOT TRUE
), steps AS (
    SELECT DISTINCT payment_terms, duration_days,
        count(*) OVER (PARTITION BY payment_terms ORDER BY duration_days DESC) AS at_risk,
        count(*) FILTER (settled) OVER (PARTITION BY payment_terms, duration_days) AS settled_count
    FROM waits
)
SELECT *, product(1 - settled_count / at_risk) OVER (PARTITION BY payment_terms ORDER BY duration_days) AS unpaid_share
FROM steps
WHERE settled_count > 0
