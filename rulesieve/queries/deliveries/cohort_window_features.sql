WITH RECURSIVE
-- with: member_rows
history AS (SELECT pt, mobile_id, back_date, age, unnest(labels) AS label FROM member_rows WHERE age BETWEEN 0 AND 219)
SELECT pt, mobile_id, back_date, coalesce(label, '') AS label,
  count(*) FILTER (age < 7) AS hits_7, count(*) FILTER (age < 30) AS hits_30, count(*) FILTER (age < 90) AS hits_90,
  count(age) AS hits_220, count(DISTINCT age) AS active_days, min(age)::INT AS days_since_last
FROM members LEFT JOIN history USING (pt, mobile_id, back_date) GROUP BY ALL
