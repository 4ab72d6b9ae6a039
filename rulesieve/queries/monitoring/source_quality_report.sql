WITH RECURSIVE
-- with: valid_days
-- with: valid_times
SELECT file_no, count(*) AS row_count, count(*) - count(day) AS bad_date, count(*) - count(moment) AS bad_time,
  count(*) FILTER (day != moment::DATE) AS date_mismatch, count(*) FILTER (coalesce(mobile_id, '') = '') AS no_phone,
  count(*) FILTER (coalesce(msg, '') = '') AS no_text, count(*) - count(DISTINCT row_key) AS repeated_keys,
  count(*) FILTER (day IS NULL OR event_time IS NULL OR msg IS NULL) AS quarantined
FROM sms_messages LEFT JOIN valid_days ON text = the_date LEFT JOIN valid_times USING (event_time)
GROUP BY file_no
