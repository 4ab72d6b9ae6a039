source AS (FROM sms_messages),
-- with: deployed_rules
