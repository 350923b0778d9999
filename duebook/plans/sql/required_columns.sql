WITH files AS (
    SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 1), []) AS names FROM ($export_fields) GROUP BY file_name
), checked AS (
    SELECT file_name,
        [name FOR name IN ['invoice_num', 'invoice_date', 'posting_date', 'due_date', 'payment_date', 'invoice_amount',
            'amount_paid', 'currency', 'status', 'vendor_num', 'po_number', 'discount_terms', 'discount_amount',
            'discount_due_date'] IF NOT list_contains(names, name)] AS missing
    FROM files
)
SELECT file_name, len(missing) = 0 AS is_valid, len(missing)::INT AS missing_count,
    coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM checked
