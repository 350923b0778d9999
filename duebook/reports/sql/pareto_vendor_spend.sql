WITH spends AS (
    SELECT vendor_name, sum(invoice_amount_usd)::DECIMAL(28,2) AS total_spend_usd
    FROM ($enrich_invoices)
    GROUP BY ALL
), in_cents AS (
    SELECT *, (total_spend_usd * 100)::HUGEINT AS own,
        (sum(total_spend_usd) OVER (ORDER BY total_spend_usd DESC NULLS LAST) * 100)::HUGEINT AS so_far,
        nullif((sum(total_spend_usd) OVER () * 100)::HUGEINT, 0) AS everything
    FROM spends
)
SELECT vendor_name, total_spend_usd,
    round(10000 * own / everything) / 100 AS spend_pct,
    round(10000 * so_far / everything) / 100 AS cumulative_pct,
    if(cumulative_pct <= 80, 'Yes', 'No') AS in_top_80
FROM in_cents
