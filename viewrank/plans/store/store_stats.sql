SELECT
    count(*) AS key_count,
    coalesce(sum(bytes), 0)::BIGINT AS size_bytes,
    round_even(size_bytes / 1048576, 2) AS size_mib
FROM (SELECT strlen(store_key) + sum(row_bytes) AS bytes FROM store_rows GROUP BY store_key)
