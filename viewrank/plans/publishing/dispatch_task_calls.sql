SELECT * FROM task_calls
