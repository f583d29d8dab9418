SELECT
    show_id,
    row_number() OVER (PARTITION BY show_id ORDER BY moves DESC, next_show_id)::INT AS rank,
    next_show_id,
    moves,
    moves / sum(moves) OVER (PARTITION BY show_id) AS move_share
FROM show_moves
QUALIFY rank <= 5
