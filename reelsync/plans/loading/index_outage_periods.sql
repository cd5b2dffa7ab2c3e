WITH attempts AS (
    SELECT *, row_number() OVER in_order AS place, lead(received_at) OVER in_order AS next_at
    FROM bulk_reply
    WINDOW in_order AS (ORDER BY received_at, reply_id)
),
failures AS (
    SELECT *, place - row_number() OVER (ORDER BY place) AS run
    FROM attempts
    WHERE http_status IS NULL OR http_status >= 500
)
SELECT arg_min(reply_id, place) AS first_reply_id, min(received_at) AS started_at, max(received_at) AS last_failed_at,
       last(next_at ORDER BY place) AS recovered_at, count(*) AS attempts, count(DISTINCT batch_id) AS batches
FROM failures
GROUP BY run
HAVING count(*) >= 3
