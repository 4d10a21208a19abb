WITH current_cp AS (
    SELECT chain_id, arg_max(block_number, commit_seq) AS ckpt
    FROM checkpoints
    GROUP BY chain_id
),
deliveries AS (
    SELECT chain_id, seq, any_value(number) AS number, any_value(received_at) AS received_at
    FROM bundles
    GROUP BY chain_id, seq
)
SELECT d.chain_id, d.seq, d.number, d.received_at
FROM deliveries d LEFT JOIN current_cp c USING (chain_id)
WHERE c.ckpt IS NULL OR d.number > c.ckpt
