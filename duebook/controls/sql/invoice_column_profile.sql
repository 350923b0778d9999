WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM ap_invoices)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), layout AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE ap_invoices)
)
SELECT layout.column_name,
    count(cells.column_name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (regexp_full_match(value, '[\t-\r\x85\pZ]*')), NULL) AS blank_count,
    if(is_text, max(length(value)), NULL)::INT AS max_length,
    if(ends_with(layout.column_name, '_date'),
        count(*) FILTER (NOT (regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value > '0001' AND try_cast(value AS DATE) IS NOT NULL) AND value IS NOT NULL),
        NULL) AS bad_date_count
FROM layout LEFT JOIN cells ON cells.column_name = layout.column_name
GROUP BY layout.column_name, is_text
