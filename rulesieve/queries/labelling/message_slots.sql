WITH RECURSIVE
source AS (FROM sms_messages),
-- with: slots
SELECT row_key, event_time, the_date, time_slot, date_slot FROM slotted
