WITH lines AS ($export_fields),
cells AS (
    SELECT file_name, r.line_no, unnest(h.fields) AS name, unnest(r.fields) AS value,
        generate_subscripts(h.fields, 1) AS place
    FROM lines r JOIN lines h USING (file_name) JOIN ($required_columns) USING (file_name)
    WHERE is_valid AND h.line_no = 1 AND r.line_no <> 1 AND r.well_quoted AND len(r.fields) = len(h.fields)
), records AS (
    SELECT file_name, line_no,
        map(list(name), list(CASE
            WHEN ends_with(name, '_date') THEN if(regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value > '0001', value, NULL)
            WHEN starts_with(name, 'fiscal_') THEN if(regexp_full_match(value, '\d{1,9}'), value, NULL)
            WHEN name = 'discount_captured' THEN if(lower(value) IN ('true', 'false'), value, NULL)
            ELSE value END)) AS f
    FROM (SELECT * FROM cells QUALIFY place = min(place) OVER (PARTITION BY file_name, line_no, name))
    WHERE name IS NOT NULL
    GROUP BY file_name, line_no
    HAVING count(*) FILTER (name IN ('invoice_amount', 'discount_amount', 'amount_paid') AND NOT regexp_full_match(value, '-?\d{1,16}(\.\d\d?)?')) = 0
)
SELECT file_name, line_no, f['invoice_num'] AS invoice_num, f['document_type'] AS document_type,
    f['vendor_num'] AS vendor_num, f['vendor_name'] AS vendor_name, f['company_code'] AS company_code,
    try_cast(f['invoice_date'] AS DATE) AS invoice_date, try_cast(f['posting_date'] AS DATE) AS posting_date,
    f['fiscal_year']::INT AS fiscal_year, f['fiscal_period']::INT AS fiscal_period,
    try_cast(f['due_date'] AS DATE) AS due_date, try_cast(f['payment_date'] AS DATE) AS payment_date,
    f['invoice_reference'] AS invoice_reference, f['po_number'] AS po_number, f['gl_account'] AS gl_account,
    f['cost_center'] AS cost_center, f['expense_type'] AS expense_type,
    f['invoice_amount']::DECIMAL(18,2) AS invoice_amount, f['discount_terms'] AS discount_terms,
    f['discount_amount']::DECIMAL(18,2) AS discount_amount, try_cast(f['discount_due_date'] AS DATE) AS discount_due_date,
    f['discount_captured']::BOOLEAN AS discount_captured, f['amount_paid']::DECIMAL(18,2) AS amount_paid,
    f['currency'] AS currency, f['payment_method'] AS payment_method, f['payment_terms'] AS payment_terms,
    f['payment_block'] AS payment_block, f['status'] AS status
FROM records
