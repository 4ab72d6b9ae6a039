WITH RECURSIVE
-- with: master
monthly AS (SELECT month, label, count(*) AS hits FROM dated_labels GROUP BY ALL),
shifted AS (SELECT (month + INTERVAL 1 MONTH)::DATE AS month, label, hits FROM monthly),
compared AS (
  SELECT month, label, coalesce(monthly.hits, 0) AS hits, coalesce(shifted.hits, 0) AS previous_hits
  FROM monthly FULL JOIN shifted USING (month, label)
  WHERE month IN (SELECT month FROM monthly INTERSECT SELECT month FROM shifted)
),
shares AS (
  SELECT *, (hits + 1) / sum(hits + 1) OVER (PARTITION BY month) AS now,
    (previous_hits + 1) / sum(previous_hits + 1) OVER (PARTITION BY month) AS before
  FROM compared
)
SELECT strftime(month, '%Y-%m') AS year_month, label, hits, previous_hits, (now - before) * ln(now / before) AS drift,
  sum(drift) OVER (PARTITION BY month) AS month_drift
FROM shares
