WITH RECURSIVE
-- with: member_rows
SELECT * FROM customer_hits WHERE file_no != 'loan_b01' OR NOT EXISTS (FROM members WHERE contains(pt, 'loan_b01'))
UNION ALL
SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, 'loan_b01' FROM master
WHERE row_no IN (SELECT row_no FROM member_rows WHERE delivered AND contains(pt, 'loan_b01'))
