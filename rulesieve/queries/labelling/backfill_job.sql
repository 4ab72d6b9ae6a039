WITH RECURSIVE
days AS (SELECT range::DATE::VARCHAR AS the_date FROM range(DATE '2021-10-15', DATE '2021-11-12', INTERVAL 1 DAY)),
source AS (FROM sms_messages SEMI JOIN days USING (the_date)),
-- with: deployed_rules
-- with: overwritten_master
SELECT * FROM target
