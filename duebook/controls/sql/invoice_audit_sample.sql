WITH items AS (
    SELECT company_code, invoice_num, max(invoice_amount_usd) AS amount_usd
    FROM ($enrich_invoices)
    WHERE invoice_num IS NOT NULL AND invoice_amount_usd > 0 AND status IS DISTINCT FROM 'Voided'
    GROUP BY ALL
), laid_out AS (
    SELECT *,
        sum(amount_usd) OVER (PARTITION BY company_code ORDER BY invoice_num)::DECIMAL(28,2) AS cumulative_usd,
        sum(amount_usd) OVER (PARTITION BY company_code)::DECIMAL(28,2) AS population_usd
    FROM items
)
SELECT company_code, invoice_num, amount_usd, count(*)::INT AS hits, cumulative_usd, population_usd
FROM laid_out, range(200) points(k)
WHERE ((2 * k + 1) * (100 * population_usd)::HUGEINT + 399) // 400
    BETWEEN (100 * (cumulative_usd - amount_usd))::HUGEINT + 1 AND (100 * cumulative_usd)::HUGEINT
GROUP BY ALL
