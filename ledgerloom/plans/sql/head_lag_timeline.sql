SELECT chain_id,
       date_trunc('hour', ts) AS hour,
       count(*) AS samples,
       avg(greatest(head - last_fetched, 0)) AS mean_fetch_lag,
       max(greatest(head - last_fetched, 0)) AS max_fetch_lag,
       avg(greatest(head - last_saved, 0)) AS mean_save_lag,
       max(greatest(head - last_saved, 0)) AS max_save_lag
FROM (SELECT DISTINCT chain_id, ts, last_fetched, last_saved, head FROM progress)
GROUP BY chain_id, date_trunc('hour', ts)
