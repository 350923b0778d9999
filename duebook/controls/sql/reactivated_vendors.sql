WITH active_days AS (
    SELECT vendor_num, posting_date, count(*) AS invoice_count,
        coalesce(sum(invoice_amount_usd), 0)::DECIMAL(28,2) AS spend_usd
    FROM ($enrich_invoices)
    WHERE status IS DISTINCT FROM 'Voided'
    GROUP BY ALL
)
SELECT today.*, (today.posting_date - earlier.posting_date)::INT AS silent_days
FROM active_days today
ASOF JOIN active_days earlier ON today.vendor_num = earlier.vendor_num AND today.posting_date > earlier.posting_date
WHERE silent_days > 180
