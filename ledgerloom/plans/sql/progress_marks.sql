SELECT chain_id,
       max(head) AS head,
       max(last_fetched) AS last_fetched,
       max(last_saved) AS last_saved,
       max(ts) AS last_ts
FROM progress
GROUP BY chain_id
