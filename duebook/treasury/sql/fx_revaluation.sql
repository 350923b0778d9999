WITH rated AS (
    SELECT company_code, currency, outstanding_amount::DECIMAL(24,2) AS balance,
        (SELECT arg_max(rate_to_usd, rate_date) FROM ap_fx_rates r
         WHERE r.currency = i.currency AND rate_date <= i.posting_date AND rate_to_usd IS NOT NULL) AS booked_rate,
        (SELECT arg_max(rate_to_usd, rate_date) FROM ap_fx_rates r
         WHERE r.currency = i.currency AND rate_date <= DATE '2025-06-30' AND rate_to_usd IS NOT NULL) AS closing_rate
    FROM ($enrich_invoices) i
    WHERE outstanding_amount > 0 AND status IS DISTINCT FROM 'Voided' AND currency <> 'USD'
)
SELECT company_code, currency, count(*) AS invoice_count, count(*) - count(booked_rate + closing_rate) AS unrated_count,
    coalesce(sum(round(balance * booked_rate, 2)) FILTER (closing_rate IS NOT NULL), 0)::DECIMAL(28,2) AS booked_usd,
    coalesce(sum(round(balance * closing_rate, 2)) FILTER (booked_rate IS NOT NULL), 0)::DECIMAL(28,2) AS closing_usd,
    (closing_usd - booked_usd)::DECIMAL(28,2) AS unrealised_loss_usd
FROM rated
GROUP BY company_code, currency
