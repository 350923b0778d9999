SELECT invoice_num, is_discount_eligible, discount_captured_calc, discount_missed_calc,
    missed_discount_flag, captured_discount_value, missed_discount_value
FROM ($enrich_invoices)
