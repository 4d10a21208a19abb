SELECT chain_id,
       date_trunc('minute', ts) AS minute,
       count(*) FILTER (WHERE stage = 'fetch') AS fetches,
       count(*) FILTER (WHERE stage = 'append') AS appends,
       count(*) FILTER (WHERE stage = 'flush') AS flushes,
       coalesce(sum(seconds) FILTER (WHERE stage = 'fetch'), 0) AS fetch_seconds,
       coalesce(sum(seconds) FILTER (WHERE stage = 'append'), 0) AS append_seconds,
       coalesce(sum(seconds) FILTER (WHERE stage = 'flush'), 0) AS flush_seconds
FROM (SELECT DISTINCT chain_id, ts, stage, seconds FROM timings)
GROUP BY chain_id, date_trunc('minute', ts)
