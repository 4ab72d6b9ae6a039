WITH RECURSIVE
source AS (FROM sms_messages),
-- with: both_releases
-- with: hits
counted AS (
  SELECT the_date, file_no, count_if(rule_set = 'current') AS before, count_if(rule_set = 'next') AS after
  FROM hit_messages GROUP BY the_date, file_no, mobile_id, time_slot, date_slot, rule_hit
)
SELECT the_date, file_no, sum(before)::BIGINT AS old_rows, sum(after)::BIGINT AS new_rows,
  sum(greatest(before - after, 0))::BIGINT AS removed_rows, sum(greatest(after - before, 0))::BIGINT AS added_rows,
  CASE WHEN old_rows = 0 THEN 'created' WHEN new_rows = 0 THEN 'dropped' ELSE 'replaced' END AS outcome
FROM counted GROUP BY the_date, file_no HAVING removed_rows + added_rows > 0
