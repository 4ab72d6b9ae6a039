-- with: slots
hit_messages AS (FROM slotted JOIN labelled USING (msg) WHERE day IS NOT NULL),
hits AS (SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, file_no FROM hit_messages),
