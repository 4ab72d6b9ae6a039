WITH RECURSIVE
source AS (
  FROM sms_messages
  QUALIFY row_number() OVER (
    PARTITION BY row_key
    ORDER BY file_no DESC, msg DESC NULLS LAST, event_time DESC NULLS LAST,
      mobile_id DESC NULLS LAST, the_date DESC NULLS LAST
  ) = 1
),
-- with: deployed_rules
-- with: hits
SELECT row_key, mobile_id, time_slot, date_slot, rule_hit, the_date, file_no FROM hit_messages
