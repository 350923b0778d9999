SELECT *, NULL::BIGINT AS last_update_id FROM ap_invoices ANTI JOIN ap_invoice_updates USING (invoice_num)
UNION ALL
SELECT * EXCLUDE (update_id, change_type, changed_at, sent_at), update_id
FROM ap_invoice_updates
QUALIFY row_number() OVER (PARTITION BY invoice_num ORDER BY changed_at DESC, update_id DESC) = 1 AND change_type <> 'D'
