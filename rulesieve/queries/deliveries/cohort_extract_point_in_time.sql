WITH RECURSIVE
-- with: member_rows
SELECT mobile_id, back_date, age::INT AS age_days, time_slot, date_slot, rule_hit, the_date
FROM member_rows WHERE contains(pt, 'loan_b01') AND age BETWEEN 0 AND 219
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY back_date) = 1
