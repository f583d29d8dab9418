SELECT * EXCLUDE (rank) FROM weekly_ranks
