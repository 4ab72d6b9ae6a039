WITH RECURSIVE
source AS (FROM sms_messages WHERE the_date = '2021-11-11' AND regexp_matches(file_no, '_000[125]_L0')),
-- with: deployed_rules
-- with: overwritten_master
SELECT * FROM target
