SELECT job_seq, rank, show_id, show_title, viewers, sessions, duration_minutes FROM job_ranks
