(WITH raw AS (SELECT *, DATE '2025-04-30' AS snapshot FROM ap_invoices)
 SELECT DATE '2025-04-30' AS snapshot_date, * FROM ($headline_figures))
UNION ALL
(WITH raw AS (SELECT *, DATE '2025-05-31' AS snapshot FROM ap_invoices)
 SELECT DATE '2025-05-31', * FROM ($headline_figures))
UNION ALL
(WITH raw AS (SELECT *, DATE '2025-06-30' AS snapshot FROM ap_invoices)
 SELECT DATE '2025-06-30', * FROM ($headline_figures))
