WITH RECURSIVE
source AS (SELECT 'master' AS table_role, * FROM sms_messages UNION ALL SELECT 'test', * FROM customer_messages),
-- with: deployed_rules
-- with: hits
-- with: members
wanted AS (
  SELECT 'loan_b0' AS delivery, * FROM members WHERE pt = 'loan_b02'
  UNION ALL SELECT 'bank_a01', * FROM members WHERE contains(pt, 'bank_a01')
),
SELECT table_role, mobile_id, time_slot, date_slot, rule_hit, the_date, file_no FROM hit_messages
UNION ALL
SELECT 'customer', mobile_id, time_slot, date_slot, rule_hit, the_date, d.delivery
FROM hit_messages h, (SELECT DISTINCT delivery FROM wanted) d
WHERE table_role = 'master' AND EXISTS (
  FROM wanted w
  WHERE w.mobile_id = h.mobile_id AND w.delivery = d.delivery
    AND date_trunc('month', h.day) BETWEEN back_date - 219 AND back_date
)
