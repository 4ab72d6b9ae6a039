WITH RECURSIVE
source AS (FROM sms_messages WHERE regexp_matches(the_date, '2021-10|2021-11-0')),
-- with: both_releases
-- with: hits
first_run AS (
  SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, file_no FROM hit_messages
  WHERE rule_set = 'next' AND regexp_matches(the_date, '2021-10')
),
second_run AS (
  SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, file_no FROM hit_messages
  WHERE rule_set = 'current' AND regexp_matches(the_date, '2021-10-3|2021-11-0')
),
after_first AS (FROM master_hits ANTI JOIN first_run USING (the_date, file_no) UNION ALL FROM first_run),
after_both AS (FROM after_first ANTI JOIN second_run USING (the_date, file_no) UNION ALL FROM second_run),
second_alone AS (FROM master_hits ANTI JOIN second_run USING (the_date, file_no) UNION ALL FROM second_run),
SELECT 'before' AS table_state, * FROM after_both UNION ALL SELECT 'after', * FROM second_alone
