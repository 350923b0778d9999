WITH digits AS (
    SELECT DISTINCT vendor_num, invoice_amount, unnest(range(1, 10)) AS digit
    FROM ap_invoices
    WHERE vendor_num IS NOT NULL AND invoice_amount >= 10 AND status IS DISTINCT FROM 'Voided'
), shares AS (
    SELECT vendor_num, digit, count(*) AS amount_count,
        avg(starts_with(invoice_amount::VARCHAR, digit::VARCHAR)::INT) - log10(1 + 1 / digit) AS excess
    FROM digits
    GROUP BY vendor_num, digit
)
SELECT vendor_num, amount_count, avg(abs(excess)) AS mean_deviation,
    arg_max(digit, excess)::INT AS overused_digit, max(excess) AS overuse
FROM shares
WHERE amount_count >= 50
GROUP BY ALL
