WITH announced AS (
    SELECT DISTINCT chain_id, seq, number FROM heads
),
current_cp AS (
    SELECT chain_id, arg_max(block_number, commit_seq) AS ckpt
    FROM checkpoints
    GROUP BY chain_id
),
with_prev AS (
    SELECT a.chain_id, a.seq, a.number,
           coalesce(lag(a.number) OVER (PARTITION BY a.chain_id ORDER BY a.seq), c.ckpt, -1) AS prev
    FROM announced a LEFT JOIN current_cp c USING (chain_id)
)
SELECT chain_id, seq, CAST(h.height AS BIGINT) AS height
FROM with_prev,
     LATERAL (SELECT unnest(generate_series(
         CASE WHEN number > prev THEN prev + 1 ELSE number END, number)) AS height) h
