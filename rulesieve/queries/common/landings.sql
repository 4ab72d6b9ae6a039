landings AS (
  SELECT the_date, file_no, landed_at, (
    SELECT min(logged_at) FROM batch_log b
    WHERE b.the_date = l.the_date AND b.file_no = l.file_no AND stage = 'finished' AND logged_at >= landed_at
  ) AS finished_at
  FROM (SELECT DISTINCT the_date, file_no, logged_at AS landed_at FROM batch_log WHERE stage = 'landed') l
),
