SELECT chain_id,
       arg_max(block_number, commit_seq) AS block_number,
       arg_max(block_hash, commit_seq) AS block_hash,
       arg_max(last_updated_at, commit_seq) AS last_updated_at,
       max(commit_seq) AS commit_seq
FROM checkpoints
GROUP BY chain_id
