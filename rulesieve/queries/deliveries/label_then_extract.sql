WITH RECURSIVE
source AS (FROM sms_messages SEMI JOIN (FROM cohort_members WHERE contains(pt, 'bank_a0')) USING (mobile_id)),
-- with: deployed_rules
-- with: hits
-- with: members
SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, 'bank_a0' AS file_no FROM hit_messages h
WHERE EXISTS (
  FROM members m
  WHERE m.mobile_id = h.mobile_id AND contains(pt, 'bank_a0')
    AND date_trunc('month', h.day) BETWEEN back_date - 219 AND back_date
)
