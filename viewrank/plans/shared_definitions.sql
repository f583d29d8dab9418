-- Definitions that the jobs' plain SQL statements share (DuckDB).
WITH marked_log AS (
    SELECT
        *,
        EXISTS (SELECT 1 FROM excluded_ips WHERE ip_address = device_ip) AS internal,
        playback_start::DATE AS play_day,
        date_trunc('week', playback_start)::DATE AS week_start,
        playback_start <= date_trunc('week', playback_start) + INTERVAL 604799 SECOND AS in_week,
        (TRY_CAST(playback_seconds AS DECIMAL(28, 6)) * 1000000)::HUGEINT AS micros
    FROM playback_log
),
counted_rows AS (
    SELECT * FROM marked_log WHERE event_type_id = 1000 AND NOT internal
),
plays AS (
    SELECT * FROM counted_rows JOIN show_catalog USING (content_id)
),
market_plays AS (
    SELECT *, 'global' AS market FROM plays
    UNION ALL
    SELECT *, dma_id::VARCHAR FROM plays WHERE dma_id <> 0
),
views AS (
    SELECT *
    FROM counted_rows
    JOIN (SELECT DISTINCT content_id, show_id FROM show_catalog) USING (content_id)
    WHERE device_id IS NOT NULL AND playback_start IS NOT NULL AND show_id IS NOT NULL
),
market_views AS (
    SELECT *, 'global' AS market FROM views
    UNION ALL
    SELECT *, dma_id::VARCHAR FROM views WHERE dma_id <> 0
),
weekly_ranks AS (
    SELECT
        week_start,
        market,
        row_number() OVER (
            PARTITION BY week_start, market
            ORDER BY count(DISTINCT device_id) DESC, show_id, show_title
        )::INT AS rank,
        show_id,
        show_title,
        count(DISTINCT device_id) AS viewers,
        count(DISTINCT session_id) AS sessions,
        (sum(micros) + sign(sum(micros)) * 3000000) // 6000000 / 10 AS duration_minutes
    FROM market_plays
    WHERE in_week
    GROUP BY week_start, market, show_id, show_title
),
show_moves AS (
    SELECT show_id, next_show_id, count(*) AS moves
    FROM (
        SELECT
            show_id,
            lead(show_id) OVER in_time AS next_show_id,
            lead(playback_start) OVER in_time - playback_start AS gap
        FROM (SELECT DISTINCT device_id, playback_start, show_id FROM views)
        WINDOW in_time AS (PARTITION BY device_id ORDER BY playback_start, show_id)
    )
    WHERE show_id <> next_show_id AND gap <= INTERVAL 2 HOUR
    GROUP BY ALL
),
home_usage AS (
    SELECT *
    FROM (SELECT DISTINCT device_id, device_ip FROM marked_log WHERE NOT internal)
    WHERE device_id IS NOT NULL AND device_ip IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY device_ip) <= 10
),
device_links AS (
    SELECT DISTINCT a.device_id, b.device_id AS other_device_id
    FROM home_usage AS a JOIN home_usage AS b USING (device_ip)
),
catalog_births AS (
    SELECT *, row_number() OVER () AS row_id
    FROM (
        SELECT * FROM show_catalog
        UNION ALL BY NAME
        SELECT content_id, show_id, show_title, item_type, command_seq AS born
        FROM catalog_commands
        WHERE verb = 'insert'
    )
),
edited_catalog AS (
    SELECT
        entry.content_id,
        if(verb = 'update', later.show_id, entry.show_id) AS show_id,
        if(verb = 'update', later.show_title, entry.show_title) AS show_title,
        if(verb = 'update', later.item_type, entry.item_type) AS item_type
    FROM catalog_births AS entry
    LEFT JOIN catalog_commands AS later
        ON later.content_id = entry.content_id
        AND verb IN ('update', 'delete')
        AND coalesce(command_seq > born, true)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY command_seq DESC) = 1
        AND count(*) FILTER (verb = 'delete') OVER (PARTITION BY row_id) = 0
),
checked_jobs AS (
    SELECT
        *,
        '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?' AS bound_form,
        TRY_CAST(if(start_date SIMILAR TO bound_form, start_date, NULL) AS TIMESTAMP)
            AS period_start,
        TRY_CAST(if(end_date SIMILAR TO bound_form, end_date, NULL) AS TIMESTAMP) AS period_end,
        coalesce(item_count >= 0 AND period_start IS NOT NULL AND period_end IS NOT NULL, false)
            AS valid,
        coalesce(nullif(dma_id, 0)::VARCHAR, 'global') AS market,
        'recommender:popularity:curated:' || string_split(start_date, ' ')[1] || ':'
            || string_split(end_date, ' ')[1] || ':' || market AS result_key
    FROM (SELECT DISTINCT * FROM ranking_jobs)
),
slice_metrics AS (
    SELECT
        period_start,
        period_end,
        market,
        show_id,
        show_title,
        count(DISTINCT device_id) AS viewers,
        count(DISTINCT session_id) AS sessions,
        (sum(micros) + sign(sum(micros)) * 3000000) // 6000000 / 10 AS duration_minutes
    FROM (SELECT DISTINCT period_start, period_end, market FROM checked_jobs WHERE valid)
    JOIN market_plays USING (market)
    WHERE playback_start BETWEEN period_start AND period_end
    GROUP BY ALL
),
job_ranks AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY job_seq ORDER BY viewers DESC, show_id, show_title)::INT
            AS rank
    FROM checked_jobs JOIN slice_metrics USING (period_start, period_end, market)
    QUALIFY rank <= item_count
),
winning_lists AS (
    SELECT result_key, job_seq, run_id, list(show_id ORDER BY rank) AS show_ids
    FROM job_ranks
    GROUP BY result_key, job_seq, run_id
    QUALIFY job_seq = max(job_seq) OVER (PARTITION BY result_key)
),
keyed_requests AS (
    SELECT
        *,
        date_trunc('week', requested_at)::DATE AS monday,
        split_part(coalesce(nullif(start_date, ''), monday::VARCHAR), ' ', 1) AS key_start,
        split_part(coalesce(nullif(end_date, ''), (monday + 6)::VARCHAR), ' ', 1) AS key_end,
        coalesce(nullif(dma_id, 0)::VARCHAR, 'global') AS market,
        concat_ws(':', 'recommender:popularity:curated', key_start, key_end, market) AS result_key,
        coalesce(nullif(item_limit, 0), 10) AS wanted
    FROM curated_requests
    WHERE content_type = 'curated'
),
stored_elements AS (
    SELECT
        result_key,
        generate_subscripts(elements, 1)::INT AS position,
        unnest(elements) AS element
    FROM (
        SELECT result_key, json_extract(TRY_CAST(payload AS JSON), '$[*]') AS elements
        FROM stored_payloads
    )
),
stored_items AS (
    SELECT
        result_key,
        position,
        if(json_type(element, '$.id') = 'VARCHAR', element ->> '$.id', NULL) AS id,
        if(json_type(element, '$.title') = 'VARCHAR', element ->> '$.title', NULL) AS title,
        if(json_type(element, '$.type') = 'VARCHAR', element ->> '$.type', NULL) AS type,
        if(json_type(element, '$.description') = 'VARCHAR', element ->> '$.description', NULL)
            AS description,
        if(json_type(element, '$.image_url') = 'VARCHAR', element ->> '$.image_url', NULL)
            AS image_url,
        id IS NOT NULL AND title IS NOT NULL
            AND coalesce(type, '') IN ('channel', 'show', 'vod', 'clip', 'live_event')
            AND coalesce(json_type(element, '$.description'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(element, '$.image_url'), 'NULL') IN ('VARCHAR', 'NULL')
            AS is_item
    FROM stored_elements
),
responses AS (
    SELECT
        request_id,
        CASE coalesce(request.content_type, '')
            WHEN 'curated' THEN 'ok' WHEN '' THEN 'missing_type' ELSE 'unsupported_type'
        END AS status,
        result_key,
        coalesce(items, []) AS items
    FROM curated_requests AS request
    LEFT JOIN keyed_requests USING (request_id)
    LEFT JOIN (
        SELECT
            request_id,
            list(struct_pack(id, title, type, description, image_url) ORDER BY position) AS items
        FROM keyed_requests JOIN stored_items USING (result_key)
        WHERE position <= wanted
        GROUP BY request_id
        HAVING bool_and(is_item)
    ) USING (request_id)
),
store_rows AS (
    SELECT
        *,
        coalesce(strlen(field_name), 0) + coalesce(strlen(entry_value), 0) + if(score IS NULL, 0, 8)
            AS row_bytes
    FROM (
        SELECT * FROM store_entries ANTI JOIN stored_payloads ON store_key = result_key
        UNION ALL BY NAME
        SELECT result_key AS store_key, 'string' AS kind, payload AS entry_value
        FROM stored_payloads
    )
),
call_bodies AS (
    SELECT
        *,
        if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL) AS members
    FROM api_calls
),
call_members AS (
    SELECT
        call_id,
        name,
        json_type(members, '/' || name) AS kind,
        members ->> ('/' || name) AS text,
        CASE
            WHEN kind = 'DOUBLE' AND TRY_CAST(text AS DOUBLE) % 1 = 0 THEN TRY_CAST(text AS BIGINT)
            WHEN text SIMILAR TO '[+-]?[0-9]+' THEN TRY_CAST(text AS BIGINT)
        END AS whole
    FROM (SELECT call_id, members, unnest(json_keys(members)) AS name FROM call_bodies)
    WHERE kind <> 'NULL'
),
task_calls AS (
    WITH calls AS (
        SELECT
            *,
            regexp_extract(url_path, '^/api/scheduler/run/([^/]+)$', 1) AS worker_name,
            TRY_CAST(members ->> '$.dma_id' AS BIGINT) AS market,
            TRY_CAST(members ->> '$.item_count' AS INT) AS length
        FROM call_bodies
        WHERE worker_name <> ''
    )
    SELECT
        call_id,
        worker_name,
        CASE
            WHEN members IS NULL THEN 'invalid_body'
            WHEN worker_name <> 'workers.curated_content_popularity' THEN 'unknown_worker'
            WHEN json_type(members, '$.start_date') = 'VARCHAR'
                AND json_type(members, '$.end_date') = 'VARCHAR'
                AND (
                    coalesce(json_type(members, '$.dma_id'), 'NULL') = 'NULL'
                    OR json_type(members, '$.dma_id') LIKE '%BIGINT' AND market IS NOT NULL
                )
                AND (
                    json_type(members, '$.item_count') IS NULL
                    OR json_type(members, '$.item_count') LIKE '%BIGINT' AND length >= 0
                )
                AND list_has_all(['start_date', 'end_date', 'dma_id', 'item_count'], json_keys(members))
                THEN 'pending'
            ELSE 'bad_arguments'
        END AS status,
        if(status = 'pending', members ->> '$.start_date', NULL) AS start_date,
        if(status = 'pending', members ->> '$.end_date', NULL) AS end_date,
        if(status = 'pending', market, NULL) AS dma_id,
        if(status = 'pending', coalesce(length, 10), NULL) AS item_count
    FROM calls
)
