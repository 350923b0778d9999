WITH shared_names AS (
    SELECT vendor_name FROM ap_invoices WHERE vendor_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT vendor_num) > 1
)
SELECT i.vendor_num, any_value(m.vendor_name) AS master_name, count(*) AS invoice_count,
    count(DISTINCT i.vendor_name) AS name_count,
    count(s.vendor_name) > 0 AS shares_name,
    count(m.vendor_num) > 0 AS in_master,
    bool_or(m.is_active IS FALSE) AS is_closed
FROM ap_invoices i
LEFT JOIN shared_names s ON s.vendor_name = i.vendor_name
LEFT JOIN ap_vendor_master m ON m.vendor_num = i.vendor_num
WHERE i.vendor_num IS NOT NULL
GROUP BY i.vendor_num
HAVING name_count > 1 OR shares_name OR NOT in_master OR is_closed
