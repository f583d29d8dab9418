SELECT * FROM weekly_ranks WHERE rank <= 10
