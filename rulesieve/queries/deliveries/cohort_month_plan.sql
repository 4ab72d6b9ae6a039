WITH RECURSIVE
-- with: valid_days
-- with: members
spanned AS (FROM members),
-- with: spanned_months
months AS (
  SELECT pt, unnest(generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH))::DATE AS month
  FROM spans
)
SELECT pt, strftime(month, '%Y-%m') AS year_month,
  (
    SELECT count(DISTINCT mobile_id) FROM members
    WHERE members.pt = months.pt AND month > back_date - 220 AND month <= back_date
  ) AS phones,
  EXISTS (FROM stepped_months s WHERE s.pt = months.pt AND s.month = months.month) AS stepped
FROM months
