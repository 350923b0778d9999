WITH documents AS ($billing_documents),
billing AS (
    WITH ap_invoices AS (SELECT * FROM documents)
    SELECT po_number, sum(invoice_amount) AS billed
    FROM ($po_billing_check)
    WHERE outcome IN ('matched', 'over_billed')
    GROUP BY ALL
)
SELECT company_code, currency, count(order_amount) AS open_orders,
    count(order_amount) FILTER (billed IS NULL) AS unbilled_orders,
    count(*) - count(order_amount) AS unlimited_orders,
    coalesce(sum(order_amount - coalesce(billed, 0)), 0)::DECIMAL(28,2) AS open_amount,
    min(order_date) AS oldest_order_date
FROM ap_purchase_orders LEFT JOIN billing USING (po_number)
WHERE (order_amount <= coalesce(billed, 0)) IS NOT TRUE
GROUP BY ALL
