SELECT
    regexp_extract(store_key, '^([^:]*):', 1) AS prefix,
    kind,
    count(*) AS key_count,
    sum(size)::BIGINT AS entries,
    sum(bytes)::BIGINT AS size_bytes,
    first(store_key ORDER BY bytes DESC, store_key) AS largest_key,
    max(bytes)::BIGINT AS largest_bytes
FROM (
    SELECT store_key, kind, count(*) AS size, strlen(store_key) + sum(row_bytes) AS bytes
    FROM store_rows
    GROUP BY store_key, kind
)
GROUP BY ALL
