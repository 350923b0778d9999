WITH latest AS (
    SELECT * FROM ap_invoice_updates
    WHERE changed_at < TIMESTAMP '2025-09-01'
    QUALIFY row_number() OVER (PARTITION BY invoice_num ORDER BY changed_at DESC, update_id DESC) = 1
), followed AS (
    SELECT i.aging_bucket AS from_bucket, i.outstanding_amount_usd, c.change_type,
        if(c.update_id IS NULL, i.status, c.status) AS later_status,
        c.update_id IS NULL OR c.invoice_amount > c.amount_paid AS still_owed,
        DATE '2025-08-31' - CASE WHEN c.update_id IS NULL THEN i.due_date
            WHEN regexp_full_match(c.due_date, '\d{4}-\d\d-\d\d') AND c.due_date > '0001' THEN try_cast(c.due_date AS DATE) END AS days_late
    FROM ($enrich_invoices) i LEFT JOIN latest c USING (invoice_num)
    WHERE i.outstanding_amount > 0 AND i.status IS DISTINCT FROM 'Voided'
)
SELECT from_bucket,
    CASE WHEN change_type = 'D' THEN 'Deleted' WHEN later_status = 'Voided' THEN 'Voided'
         WHEN still_owed IS NOT TRUE THEN 'Settled' WHEN days_late > 90 THEN '90+ Days' WHEN days_late > 60 THEN '61-90 Days'
         WHEN days_late > 30 THEN '31-60 Days' WHEN days_late > 0 THEN '0-30 Days' ELSE 'Current' END AS to_state,
    count(*) AS invoice_count,
    coalesce(sum(outstanding_amount_usd), 0)::DECIMAL(28,2) AS opening_balance_usd,
    round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY from_bucket)) / 10 AS share_pct
FROM followed
GROUP BY 1, 2
