WITH RECURSIVE
-- with: landings
SELECT *, (epoch_us(finished_at) - epoch_us(landed_at)) // 1000000 AS delay_seconds,
  CASE
    WHEN finished_at IS NULL THEN 'open' WHEN finished_at <= landed_at + INTERVAL 2 HOUR THEN 'on_time' ELSE 'late'
  END AS status,
  (
    SELECT count(DISTINCT logged_at) FROM batch_log b
    WHERE b.the_date = l.the_date AND b.file_no = l.file_no AND stage = 'failed'
      AND logged_at BETWEEN landed_at AND coalesce(finished_at, logged_at)
  ) AS failures,
  (SELECT count(*) FROM sms_messages m WHERE m.the_date = l.the_date AND m.file_no = l.file_no) AS messages
FROM landings l
