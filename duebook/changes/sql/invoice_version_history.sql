WITH changes AS (
    SELECT *, row_number() OVER in_turn AS turn,
        change_type <> 'D' AND (coalesce(lag(change_type) OVER in_turn, 'D') = 'D'
            OR (vendor_num, cost_center, status, invoice_amount, amount_paid)
                IS DISTINCT FROM lag((vendor_num, cost_center, status, invoice_amount, amount_paid)) OVER in_turn) AS starts
    FROM (SELECT DISTINCT * FROM ap_invoice_updates)
    WINDOW in_turn AS (PARTITION BY invoice_num ORDER BY changed_at, update_id)
), versions AS (
    SELECT invoice_num, (row_number() OVER (PARTITION BY invoice_num ORDER BY turn))::INT AS version_no, update_id,
        vendor_num, cost_center, status, invoice_amount, amount_paid, changed_at AS valid_from,
        (SELECT min(n.changed_at) FROM changes n
         WHERE n.invoice_num = c.invoice_num AND n.turn > c.turn AND (n.starts OR n.change_type = 'D')) AS valid_to
    FROM changes c
    WHERE starts
)
SELECT *, valid_to IS NULL AS is_current FROM versions
