WITH months AS (
    SELECT company_code, date_trunc('month', posting_date)::DATE AS month_start, count(*) AS invoice_count,
        round(1000 * count(*) FILTER (is_exception) / count(*)) / 10 AS exception_rate_pct,
        coalesce(sum(invoice_amount_usd), 0)::DECIMAL(28,2) AS spend_usd
    FROM ($enrich_invoices)
    WHERE posting_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
    (sum(m.spend_usd) OVER (PARTITION BY m.company_code, year(m.month_start) ORDER BY m.month_start))::DECIMAL(28,2) AS ytd_spend_usd,
    round((100000 * (m.spend_usd - p.spend_usd))::HUGEINT / (100 * p.spend_usd)::HUGEINT) / 10 AS month_growth_pct,
    round((100000 * (m.spend_usd - y.spend_usd))::HUGEINT / (100 * y.spend_usd)::HUGEINT) / 10 AS year_growth_pct
FROM months m
LEFT JOIN months p ON p.company_code IS NOT DISTINCT FROM m.company_code
    AND p.month_start + INTERVAL 1 MONTH = m.month_start AND p.spend_usd > 0
LEFT JOIN months y ON y.company_code IS NOT DISTINCT FROM m.company_code
    AND y.month_start + INTERVAL 12 MONTH = m.month_start AND y.spend_usd > 0
