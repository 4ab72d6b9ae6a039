WITH RECURSIVE
-- with: all_labelled
-- with: hits
-- with: members
wanted AS (
  SELECT DISTINCT pt, mobile_id, day FROM members JOIN hit_messages USING (mobile_id)
  WHERE date_trunc('month', day) BETWEEN back_date - 219 AND back_date
)
SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, pt AS file_no
FROM hit_messages JOIN wanted USING (mobile_id, day)
