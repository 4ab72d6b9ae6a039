WITH RECURSIVE
-- with: all_labelled
-- with: slots
sent AS (
  SELECT app_name, strftime(day, '%Y-%m') AS year_month, labels
  FROM slotted LEFT JOIN labelled USING (msg) WHERE app_name != '' AND day IS NOT NULL
),
months AS (
  SELECT app_name, label, year_month, count(*) AS messages, count(*) FILTER (list_contains(labels, label)) AS hits
  FROM sent JOIN (SELECT DISTINCT app_name, unnest(labels) AS label FROM sent) USING (app_name) GROUP BY ALL
)
SELECT *, messages * sum(hits) OVER earlier / sum(messages) OVER earlier AS expected_hits FROM months
WINDOW earlier AS (PARTITION BY app_name, label ORDER BY year_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
QUALIFY expected_hits >= 5 AND 4 * hits <= expected_hits
