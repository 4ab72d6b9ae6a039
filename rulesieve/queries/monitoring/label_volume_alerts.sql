WITH RECURSIVE
-- with: master
days AS (SELECT unnest(generate_series(min(day) + 28, max(day), INTERVAL 1 DAY))::DATE AS alert_date FROM master),
counted AS (
  SELECT label, alert_date, count(*) FILTER (day = alert_date) AS hits, count(*) FILTER (day < alert_date) AS earlier
  FROM days JOIN dated_labels ON day BETWEEN alert_date - 28 AND alert_date GROUP BY ALL
)
SELECT label, alert_date, hits, earlier / 28 AS baseline,
  CASE
    WHEN hits >= 5 AND hits * 28 > 3 * earlier THEN 'surge'
    WHEN earlier >= 5 * 28 AND earlier > 3 * hits * 28 THEN 'drop'
  END AS alert
FROM counted WHERE alert IS NOT NULL
