SELECT chain_id, seq, any_value(number) AS number, count(*) AS copies,
       count(DISTINCT b) = 1 AS identical
FROM bundles b
GROUP BY chain_id, seq
HAVING count(*) > 1
