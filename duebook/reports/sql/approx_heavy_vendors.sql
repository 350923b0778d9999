SELECT vendor_num, count(*) AS estimated_invoices, (SELECT count(vendor_num) FROM ap_invoices) AS total_invoices
FROM ap_invoices
WHERE vendor_num IS NOT NULL
GROUP BY vendor_num
HAVING count(*) * 200 >= (SELECT count(vendor_num) FROM ap_invoices)
