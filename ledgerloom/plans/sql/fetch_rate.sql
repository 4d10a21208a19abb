WITH samples AS (
    SELECT DISTINCT chain_id, ts, last_fetched FROM progress
),
last_per_window AS (
    SELECT chain_id,
           date_trunc('second', ts) AS window_start,
           arg_max(ts, (ts, last_fetched)) AS ts,
           arg_max(last_fetched, (ts, last_fetched)) AS last_fetched
    FROM samples
    GROUP BY chain_id, date_trunc('second', ts)
),
with_prev AS (
    SELECT *,
           lag(ts) OVER w AS prev_ts,
           lag(last_fetched) OVER w AS prev_fetched
    FROM last_per_window
    WINDOW w AS (PARTITION BY chain_id ORDER BY window_start)
)
SELECT chain_id, window_start, ts, last_fetched,
       CASE WHEN prev_ts IS NULL OR prev_fetched = 0 THEN 0.0
            ELSE greatest(last_fetched - prev_fetched, 0)
                 / (epoch_us(ts) - epoch_us(prev_ts)) * 1e6
       END AS rate
FROM with_prev
