WITH bills AS (
    SELECT invoice_num, invoice_amount, currency, invoice_date,
        upper(regexp_replace(invoice_reference, '[^A-Za-z0-9]', '', 'g')) AS cleaned
    FROM ($enrich_invoices)
    WHERE invoice_amount > 0 AND cleaned <> ''
)
SELECT a.invoice_num AS invoice_a, b.invoice_num AS invoice_b, min(levenshtein(a.cleaned, b.cleaned))::INT AS edit_distance
FROM bills a JOIN bills b USING (invoice_amount, currency, invoice_date)
WHERE a.invoice_num < b.invoice_num
GROUP BY ALL
HAVING edit_distance <= 2
