WITH names AS (
    SELECT vendor_num, lower(regexp_replace(vendor_name, '[^A-Za-z0-9]', '', 'g')) AS name FROM ap_vendor_master
), trigrams AS (
    SELECT DISTINCT vendor_num, substr(name, start, 3) AS trigram
    FROM (SELECT *, unnest(range(1, length(name) - 1)) AS start FROM names)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY vendor_num) AS size FROM trigrams
)
SELECT a.vendor_num AS vendor_a, b.vendor_num AS vendor_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (trigram)
WHERE a.vendor_num < b.vendor_num
GROUP BY a.vendor_num, b.vendor_num, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
