WITH RECURSIVE
source AS (FROM sms_messages WHERE the_date = '2021-11-11' AND file_no = 'merge_20211111_0002_L0'),
-- with: both_releases
-- with: hits
SELECT rule_set, mobile_id, event_time, msg, time_slot, date_slot, rule_hit, the_date, file_no FROM hit_messages
