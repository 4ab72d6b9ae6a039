WITH RECURSIVE
calls(call_no, run_mode) AS (VALUES (1, 'batch'), (2, 'bulk'), (3, 'customer'), (4, 'customer'), (5, 'test')),
source AS (
  SELECT 1 AS call_no, * FROM sms_messages WHERE the_date = '2021-11-11' AND contains(file_no, 'L0')
  UNION ALL SELECT 2, * FROM sms_messages WHERE contains(the_date, '-11-1')
  UNION ALL SELECT 3, * FROM sms_messages WHERE file_no = 'merge_20211112_0001_L0'
  UNION ALL SELECT 4, * FROM sms_messages WHERE file_no = 'all'
  UNION ALL SELECT 5, * FROM sms_messages
),
-- with: deployed_rules
-- with: hits
SELECT call_no, run_mode,
  (SELECT count(*) FROM source r WHERE r.call_no = calls.call_no) AS selected_rows,
  (SELECT count(*) FROM hit_messages r WHERE r.call_no = calls.call_no) AS written_rows,
  (SELECT count(DISTINCT (the_date, file_no)) FROM hit_messages r WHERE r.call_no = calls.call_no) AS written_batches
FROM calls
