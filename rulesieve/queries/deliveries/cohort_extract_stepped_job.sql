WITH RECURSIVE
-- with: member_rows
spanned AS (SELECT 'loan_b01' AS pt, back_date FROM members WHERE contains(members.pt, 'loan_b01')),
-- with: spanned_months
SELECT * FROM customer_hits WHERE file_no = 'loan_b01' AND NOT EXISTS (FROM spanned)
UNION ALL
SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, 'loan_b01'
FROM master SEMI JOIN stepped_months USING (month)
WHERE row_no IN (SELECT row_no FROM member_rows WHERE delivered AND contains(pt, 'loan_b01'))
