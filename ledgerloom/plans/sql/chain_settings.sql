SELECT chain_id,
       regexp_replace(trim(name), '\s+', ' ', 'g') AS name,
       lower(regexp_replace(trim(name), '\s+', ' ', 'g')) AS name_key,
       CAST(coalesce(max_blocks_per_second, 100) AS INTEGER) AS max_blocks_per_second,
       CAST(coalesce(batch_save_size, 1000) AS INTEGER) AS batch_save_size,
       CAST(coalesce(batch_save_size, 1000) AS INTEGER) AS bucket_size,
       op_stack
FROM chains
