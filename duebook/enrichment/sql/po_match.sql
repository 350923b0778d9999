SELECT invoice_num, po_number, status, is_po_based, has_po_exception, first_pass_match
FROM ($enrich_invoices)
