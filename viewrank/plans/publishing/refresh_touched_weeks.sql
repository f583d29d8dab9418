SELECT *
FROM weekly_ranks
WHERE rank <= 10
  AND week_start IN (SELECT week_start FROM plays WHERE in_week AND loaded_at >= '2024-02-10')
