WITH RECURSIVE
-- with: member_rows
SELECT * FROM customer_hits WHERE file_no NOT IN (SELECT pt FROM members)
UNION ALL
SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, pt
FROM master JOIN (SELECT DISTINCT row_no, pt FROM member_rows WHERE delivered) USING (row_no)
