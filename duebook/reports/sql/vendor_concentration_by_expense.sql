WITH spends AS (
    SELECT expense_type, vendor_num, sum(invoice_amount_usd)::DECIMAL(28,2) AS spend
    FROM ($enrich_invoices)
    WHERE vendor_num IS NOT NULL
    GROUP BY ALL
    HAVING spend > 0
), ranked AS (
    SELECT *, row_number() OVER largest_first AS place, sum(spend) OVER largest_first AS so_far,
        sum(spend) OVER (PARTITION BY expense_type) AS everything
    FROM spends
    WINDOW largest_first AS (PARTITION BY expense_type ORDER BY spend DESC, vendor_num)
)
SELECT expense_type, count(*) AS vendor_count, sum(spend)::DECIMAL(28,2) AS spend_usd,
    arg_min(vendor_num, place) AS top_vendor_num,
    max(spend::DOUBLE / everything::DOUBLE) AS top_share,
    sum(pow(spend::DOUBLE / everything::DOUBLE, 2)) AS concentration_index,
    min(place) FILTER (so_far * 5 >= everything * 4) AS vendors_for_80
FROM ranked
GROUP BY ALL
