WITH billed AS (
    SELECT * REPLACE (regexp_extract(po_number, '(?s)[^\t-\r\x85\pZ](.*[^\t-\r\x85\pZ])?') AS po_number)
    FROM ($enrich_invoices)
    WHERE is_po_based AND status IS DISTINCT FROM 'Voided'
), checked AS (
    SELECT b.invoice_num, b.po_number, b.invoice_amount, o.order_amount, b.posting_date,
        CASE WHEN o.po_number IS NULL THEN 'unknown_order'
             WHEN (b.vendor_num = o.vendor_num) IS NOT TRUE THEN 'vendor_mismatch'
             WHEN (b.currency = o.currency) IS NOT TRUE THEN 'currency_mismatch' END AS problem
    FROM billed b LEFT JOIN ap_purchase_orders o ON o.po_number = b.po_number
)
SELECT invoice_num, po_number, invoice_amount, order_amount,
    if(problem IS NULL,
        sum(coalesce(invoice_amount, 0)) OVER (PARTITION BY po_number, problem ORDER BY posting_date NULLS LAST),
        NULL)::DECIMAL(28,2) AS billed_to_date,
    coalesce(problem, if(billed_to_date > order_amount, 'over_billed', 'matched')) AS outcome
FROM checked
