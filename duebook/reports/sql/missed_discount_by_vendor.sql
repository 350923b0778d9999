SELECT vendor_name, count(*) AS eligible_invoices,
    count(*) FILTER (discount_captured_calc) AS captured,
    count(*) FILTER (discount_missed_calc) AS missed,
    sum(captured_discount_value)::DECIMAL(28,2) AS value_captured_usd,
    sum(missed_discount_value)::DECIMAL(28,2) AS value_missed_usd
FROM ($enrich_invoices)
WHERE is_discount_eligible
GROUP BY ALL
