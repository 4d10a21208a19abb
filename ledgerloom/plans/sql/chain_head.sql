SELECT chain_id,
       max(seq) AS seq,
       arg_max(number, seq) AS number,
       arg_max(hash, seq) AS hash,
       max(number) AS highest
FROM heads
GROUP BY chain_id
