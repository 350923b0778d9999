SELECT currency, count(*) AS invoice_count FROM ap_invoices WHERE currency NOT IN ('USD', 'EUR', 'MXN') GROUP BY ALL
