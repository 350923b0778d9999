WITH checked AS (
    SELECT i.company_code, cost_center, invoice_amount_usd,
        if(order_date > invoice_date, order_date - invoice_date, NULL) AS days_late
    FROM ($enrich_invoices) i
    JOIN ap_purchase_orders o
        ON o.po_number = nullif(regexp_replace(i.po_number, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g'), '')
    WHERE status IS DISTINCT FROM 'Voided' AND invoice_date IS NOT NULL AND order_date IS NOT NULL
)
SELECT company_code, cost_center, count(*) AS checked_invoices, count(days_late) AS after_the_fact,
    round(1000 * count(days_late) / count(*)) / 10 AS after_the_fact_pct,
    coalesce(sum(invoice_amount_usd) FILTER (days_late > 0), 0)::DECIMAL(28,2) AS after_the_fact_usd,
    round(10 * sum(days_late) / count(days_late)) / 10 AS avg_days_late
FROM checked
GROUP BY ALL
