WITH cells AS (
    SELECT *, sum(viewers * viewers) OVER (PARTITION BY dma_id) AS squares
    FROM (
        SELECT dma_id, show_id, count(DISTINCT device_id) AS viewers
        FROM views
        WHERE dma_id <> 0
        GROUP BY ALL
    )
),
pairs AS (
    SELECT
        a.dma_id,
        b.dma_id AS other_dma_id,
        count(*) AS shared_shows,
        sum(a.viewers * b.viewers) / sqrt(a.squares * b.squares) AS cosine
    FROM cells AS a JOIN cells AS b USING (show_id)
    WHERE a.dma_id <> b.dma_id
    GROUP BY a.dma_id, b.dma_id, a.squares, b.squares
)
SELECT
    dma_id,
    row_number() OVER (PARTITION BY dma_id ORDER BY round(cosine, 9) DESC, other_dma_id)::INT
        AS rank,
    * EXCLUDE (dma_id)
FROM pairs
QUALIFY rank <= 5
