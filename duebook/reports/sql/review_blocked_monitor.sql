SELECT status, count(*) AS invoice_count,
    count(*) FILTER (DATE '2025-06-30' - posting_date > if(status = 'Blocked', 30, 15)) AS stalled_count,
    count(*) FILTER (is_po_based) AS po_exception_count,
    sum(outstanding_amount_usd)::DECIMAL(28,2) AS balance_usd,
    (max(DATE '2025-06-30' - posting_date) FILTER (invoice_amount > amount_paid))::INT AS max_days_open
FROM ($enrich_invoices)
WHERE status IN ('Blocked', 'In Review')
GROUP BY ALL
