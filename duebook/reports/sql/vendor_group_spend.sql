WITH RECURSIVE walks AS (
    SELECT vendor_num, [vendor_num] AS path, parent_vendor_num AS onward FROM ap_vendor_master
    UNION ALL
    SELECT w.vendor_num, list_append(w.path, m.vendor_num), m.parent_vendor_num
    FROM walks w JOIN ap_vendor_master m ON m.vendor_num = w.onward
    WHERE NOT list_contains(w.path, w.onward)
), owners AS (
    SELECT vendor_num,
        if(list_contains(path, onward), list_min(path[list_position(path, onward):]), path[-1]) AS group_vendor_num,
        (list_position(path, group_vendor_num) - 1)::INT AS depth
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY vendor_num ORDER BY len(path) DESC) = 1
), spends AS (
    SELECT vendor_num, sum(invoice_amount_usd) AS spend FROM ($enrich_invoices) GROUP BY ALL
)
SELECT owners.*, count(*) OVER owner AS group_size,
    coalesce(spend, 0)::DECIMAL(28,2) AS own_spend_usd,
    coalesce(sum(spend) OVER owner, 0)::DECIMAL(28,2) AS group_spend_usd
FROM owners LEFT JOIN spends USING (vendor_num)
WINDOW owner AS (PARTITION BY group_vendor_num)
