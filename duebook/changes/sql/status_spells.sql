-- The unbroken stays in one status, from a relation named feed that holds each change once.
WITH changes AS (
    SELECT invoice_num, update_id, changed_at, if(change_type = 'D', NULL, status) AS state,
        row_number() OVER in_turn AS turn, lead(changed_at) OVER in_turn AS next_change
    FROM feed
    WINDOW in_turn AS (PARTITION BY invoice_num ORDER BY changed_at, update_id)
), runs AS (
    SELECT *, turn - row_number() OVER (PARTITION BY invoice_num, state ORDER BY turn) AS run
    FROM changes
    WHERE state IS NOT NULL
)
SELECT first(update_id ORDER BY turn) AS update_id, invoice_num, state AS status,
    min(changed_at) AS started_at, last(next_change ORDER BY turn) AS ended_at
FROM runs
GROUP BY invoice_num, state, run
