WITH RECURSIVE
-- with: all_labelled
-- with: hits
SELECT mobile_id, event_time, msg, time_slot, date_slot, rule_hit, the_date, file_no FROM hit_messages
