WITH RECURSIVE
-- with: all_labelled
-- with: hits
SELECT DISTINCT row_key, mobile_id, time_slot, date_slot, rule_hit, the_date FROM hit_messages
