rule_rows AS (SELECT 'current' AS rule_set, * FROM label_rules UNION ALL SELECT 'next', * FROM next_rules),
-- with: firing
