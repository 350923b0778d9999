WITH rated AS (
    SELECT company_code, currency, date_trunc('month', payment_date)::DATE AS month_start,
        amount_paid::DECIMAL(24,2) AS paid,
        (SELECT arg_max(rate_to_usd, rate_date) FROM ap_fx_rates r
         WHERE r.currency = i.currency AND rate_date <= i.posting_date AND rate_to_usd IS NOT NULL) AS booked_rate,
        (SELECT arg_max(rate_to_usd, rate_date) FROM ap_fx_rates r
         WHERE r.currency = i.currency AND rate_date <= i.payment_date AND rate_to_usd IS NOT NULL) AS settled_rate
    FROM ($enrich_invoices) i
    WHERE amount_paid <> 0 AND payment_date IS NOT NULL AND status IS DISTINCT FROM 'Voided' AND currency <> 'USD'
)
SELECT company_code, currency, month_start, count(*) AS invoice_count,
    count(*) - count(booked_rate + settled_rate) AS unrated_count,
    coalesce(sum(round(paid * booked_rate, 2)) FILTER (settled_rate IS NOT NULL), 0)::DECIMAL(28,2) AS booked_usd,
    coalesce(sum(round(paid * settled_rate, 2)) FILTER (booked_rate IS NOT NULL), 0)::DECIMAL(28,2) AS settled_usd,
    (settled_usd - booked_usd)::DECIMAL(28,2) AS realised_loss_usd
FROM rated
GROUP BY company_code, currency, month_start
