WITH RECURSIVE
source AS (FROM sms_messages WHERE regexp_matches(the_date, '2021-1[12]')),
-- with: deployed_rules
-- with: overwritten_master
SELECT * FROM target
