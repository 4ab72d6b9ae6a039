-- with: master
-- with: members
member_rows AS (
  SELECT *, back_date - day AS age, month > back_date - 220 AND month <= back_date AS delivered
  FROM members JOIN master USING (mobile_id)
  WHERE day IS NOT NULL
),
