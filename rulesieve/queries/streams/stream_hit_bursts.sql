WITH RECURSIVE
-- with: all_labelled
-- with: hits
-- with: valid_times
codes AS (
  SELECT DISTINCT mobile_id, row_key, time, epoch(moment) AS second
  FROM hit_messages JOIN valid_times USING (event_time) WHERE mobile_id != '' AND list_contains(labels, 'otp')
),
gaps AS (SELECT *, second - lag(second) OVER (PARTITION BY mobile_id ORDER BY second) AS gap FROM codes),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY mobile_id ORDER BY second) AS burst FROM gaps)
SELECT mobile_id, min(time) AS first_time, max(time) AS last_time, count(*) AS messages
FROM numbered GROUP BY mobile_id, burst HAVING messages >= 2
