WITH billed AS (
    SELECT invoice_num, vendor_num, currency, invoice_amount FROM ap_invoices WHERE invoice_amount > 0
), centres AS (
    SELECT vendor_num, currency, count(*) AS group_size,
        list(invoice_amount ORDER BY invoice_amount)[(count(*) + 1) // 2] AS median_amount
    FROM billed
    GROUP BY vendor_num, currency
), spreads AS (
    SELECT vendor_num, currency,
        list_sort(list(abs(invoice_amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(18,2) AS median_deviation
    FROM billed JOIN centres USING (vendor_num, currency)
    GROUP BY vendor_num, currency
)
SELECT *, (invoice_amount - median_amount)::DOUBLE / median_deviation::DOUBLE AS score
FROM billed JOIN centres USING (vendor_num, currency) JOIN spreads USING (vendor_num, currency)
WHERE group_size >= 10 AND median_deviation > 0 AND invoice_amount - median_amount > 10 * median_deviation
