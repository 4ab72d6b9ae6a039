WITH
request AS (SELECT mobile_id FROM cohort_members WHERE pt = 'cover_d02' AND mobile_id != ''),
stored AS (SELECT 'master' AS table_role, * FROM master_hits UNION ALL SELECT 'customer', * FROM customer_hits),
SELECT * FROM stored ANTI JOIN request USING (mobile_id)
