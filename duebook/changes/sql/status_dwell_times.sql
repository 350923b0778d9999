WITH feed AS (SELECT DISTINCT * FROM ap_invoice_updates),
spells AS (SELECT status, (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS seconds FROM ($status_spells))
SELECT status, count(seconds) AS finished_spells, count(*) - count(seconds) AS ongoing_spells, avg(seconds) AS avg_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds, max(seconds) AS max_seconds
FROM spells
GROUP BY status
