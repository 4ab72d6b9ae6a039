rule_rows AS (SELECT 'current' AS rule_set, * FROM label_rules),
-- with: firing
