SELECT currency, count(*) AS invoice_count FROM ap_invoices WHERE currency IS NOT NULL GROUP BY ALL
