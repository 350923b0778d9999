WITH checked AS (
    SELECT vendor_num, invoice_amount_usd,
        try_cast(regexp_extract(v.payment_terms, '(?i)\bnet *([0-9]{1,4})\b', 1) AS INT) AS agreed_days,
        agreed_days - (due_date - posting_date) AS days_lost
    FROM ($enrich_invoices)
    JOIN ap_vendor_master v USING (vendor_num)
    WHERE invoice_amount > 0 AND status IS DISTINCT FROM 'Voided'
)
SELECT vendor_num, agreed_days, count(days_lost) AS checked_invoices,
    count(*) FILTER (days_lost > 0) AS shortened_invoices,
    round(10 * sum(days_lost) FILTER (days_lost > 0) / shortened_invoices) / 10 AS avg_days_lost,
    coalesce(sum(invoice_amount_usd::DECIMAL(28,2) * days_lost) FILTER (days_lost > 0), 0)::DECIMAL(28,2) AS usd_days_lost
FROM checked
GROUP BY vendor_num, agreed_days
HAVING shortened_invoices > 0
