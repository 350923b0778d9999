WITH RECURSIVE bills AS (
    SELECT *, nullif(upper(regexp_replace(invoice_reference, '[^A-Za-z0-9]', '', 'g')), '') AS cleaned
    FROM ($enrich_invoices)
    WHERE invoice_num IS NOT NULL AND currency IS NOT NULL AND invoice_amount > 0 AND status IS DISTINCT FROM 'Voided'
), links AS (
    SELECT DISTINCT a.invoice_num AS one, b.invoice_num AS other
    FROM bills a JOIN bills b USING (currency, invoice_amount)
    WHERE a.invoice_num <> b.invoice_num
        AND (a.cleaned = b.cleaned OR a.vendor_num = b.vendor_num AND a.invoice_date = b.invoice_date)
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS invoice_num, min(other) AS case_id, count(*) AS case_size,
    count(*) FILTER (other IN (SELECT invoice_num FROM bills WHERE status = 'Paid')) AS paid_invoices
FROM reach
GROUP BY one
