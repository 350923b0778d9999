WITH lines AS ($export_fields)
SELECT file_name, r.line_no, r.line AS line_text,
    CASE WHEN NOT r.well_quoted THEN 'bad_quoting'
         WHEN len(r.fields) <> len(h.fields) THEN 'wrong_field_count'
         ELSE ['bad_' || name FOR name IN ['invoice_amount', 'discount_amount', 'amount_paid']
             IF NOT regexp_full_match(r.fields[list_position(h.fields, name)], '-?\d{1,16}(\.\d\d?)?')][1] END AS reason
FROM lines r JOIN lines h USING (file_name) JOIN ($required_columns) USING (file_name)
WHERE is_valid AND h.line_no = 1 AND r.line_no <> 1 AND reason IS NOT NULL
    AND r.line NOT IN ('', h.line, chr(65279) || h.line)
