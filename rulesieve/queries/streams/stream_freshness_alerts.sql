WITH RECURSIVE
-- with: landings
SELECT the_date, file_no, landed_at, landed_at + INTERVAL 2 HOUR AS due_at FROM landings
WHERE (finished_at IS NULL OR finished_at > due_at) AND due_at < (SELECT max(logged_at) FROM batch_log)
