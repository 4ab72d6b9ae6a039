WITH RECURSIVE
source AS (FROM sms_messages WHERE regexp_matches(the_date, '2021-10-2|2021-11-11')),
rule_rows AS (SELECT 'next' AS rule_set, * FROM next_rules),
-- with: firing
-- with: hits
SELECT * FROM master_hits WHERE NOT regexp_matches(the_date, '2021-10-2|2021-11-11') UNION ALL FROM hits
