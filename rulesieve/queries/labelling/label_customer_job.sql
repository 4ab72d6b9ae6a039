WITH RECURSIVE
source AS (FROM customer_messages WHERE file_no = 'loan_b01'),
-- with: deployed_rules
-- with: hits
SELECT * FROM customer_hits ANTI JOIN hits USING (the_date, file_no) UNION ALL FROM hits
