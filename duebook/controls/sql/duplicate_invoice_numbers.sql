SELECT invoice_num, count(*) AS occurrences, count(DISTINCT ap_invoices) AS distinct_rows
FROM ap_invoices
GROUP BY invoice_num
HAVING occurrences > 1
