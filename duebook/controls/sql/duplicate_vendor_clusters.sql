WITH RECURSIVE cleaned AS (
    SELECT vendor_num,
        nullif(upper(regexp_replace(tax_id, '[^A-Za-z0-9]', '', 'g')), '') AS tax,
        nullif(upper(regexp_replace(bank_account, '[^A-Za-z0-9]', '', 'g')), '') AS account
    FROM ap_vendor_master
), links AS (
    SELECT a.vendor_num AS one, b.vendor_num AS other FROM cleaned a JOIN cleaned b USING (tax)
    UNION
    SELECT a.vendor_num, b.vendor_num FROM cleaned a JOIN cleaned b USING (account)
), reach AS (
    SELECT vendor_num AS one, vendor_num AS other FROM cleaned
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS vendor_num, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY one
