WITH RECURSIVE
-- with: all_labelled
sent AS (
  SELECT coalesce(nullif(app_name, ''), suspected_app_name, '') AS sender, labels
  FROM source LEFT JOIN labelled USING (msg)
),
main AS (
  SELECT sender, label, count(*) AS label_rows FROM (SELECT sender, unnest(labels) AS label FROM sent)
  GROUP BY sender, label
  QUALIFY row_number() OVER (PARTITION BY sender ORDER BY label_rows DESC, label) = 1
)
SELECT sender, count(*) AS messages, count(labels) AS labelled, count(labels) / count(*) AS labelled_share,
  label AS main_label, coalesce(label_rows, 0) AS main_label_rows
FROM sent LEFT JOIN main USING (sender) GROUP BY ALL
