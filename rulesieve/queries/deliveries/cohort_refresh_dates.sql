WITH
-- with: member_rows
SELECT * FROM customer_hits WHERE NOT (file_no = 'loan_b01' AND regexp_matches(the_date, '2021-1[12]'))
UNION ALL
SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, 'loan_b01' FROM master
WHERE regexp_matches(the_date, '2021-1[12]')
  AND row_no IN (SELECT row_no FROM member_rows WHERE delivered AND regexp_matches(pt, 'loan_b01'))
