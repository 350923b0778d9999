WITH raw AS (SELECT *, DATE '2025-06-30' AS snapshot FROM ap_invoices)
SELECT * FROM ($enrichment_rules)
