WITH placed AS MATERIALIZED (
    SELECT invoice_num, vendor_num, invoice_amount, posting_date,
        row_number() OVER (ORDER BY posting_date, invoice_num NULLS LAST) AS place
    FROM ($enrich_invoices)
)
SELECT i.invoice_num, i.vendor_num, i.invoice_amount, i.posting_date, count(*) AS earlier_matches,
    last(e.invoice_num ORDER BY e.place) AS previous_invoice_num,
    (i.posting_date - max(e.posting_date))::INT AS days_since_previous
FROM placed i JOIN placed e USING (vendor_num, invoice_amount)
WHERE e.place < i.place AND i.posting_date - e.posting_date <= 30
GROUP BY i.place, i.invoice_num, i.vendor_num, i.invoice_amount, i.posting_date
