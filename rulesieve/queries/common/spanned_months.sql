spans AS (SELECT pt, min(back_date) - 220 AS first_day, max(back_date) AS last_day FROM spanned GROUP BY pt),
steps AS (
  SELECT pt, first_day AS day, last_day FROM spans
  UNION ALL
  SELECT pt, (day + INTERVAL 1 MONTH)::DATE, last_day FROM steps WHERE day + INTERVAL 1 MONTH <= last_day
),
stepped_months AS (SELECT pt, date_trunc('month', day)::DATE AS month FROM steps),
