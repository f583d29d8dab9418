SELECT * FROM winning_lists
