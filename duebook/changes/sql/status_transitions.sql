WITH states AS (
    SELECT DISTINCT invoice_num, update_id, changed_at, if(change_type = 'D', 'Deleted', status) AS state
    FROM ap_invoice_updates
    WHERE state IS NOT NULL
), entries AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY invoice_num ORDER BY changed_at, update_id)
), moves AS (
    SELECT state AS from_status, lead(state) OVER in_turn AS to_status,
        (epoch_us(lead(changed_at) OVER in_turn) - epoch_us(changed_at)) // 1000000 AS seconds
    FROM entries
    WINDOW in_turn AS (PARTITION BY invoice_num ORDER BY changed_at, update_id)
)
SELECT from_status, to_status, count(*) AS move_count,
    round(10 * sum(seconds) / count(*)) / 10 AS avg_seconds_before,
    round(1000 * count(*) / sum(count(*)) OVER (PARTITION BY from_status)) / 10 AS share_pct
FROM moves
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
