-- with: valid_days
master AS MATERIALIZED (
  SELECT master_hits.*, row_number() OVER () AS row_no, day, date_trunc('month', day)::DATE AS month,
    list_distinct(list_filter(string_split(rule_hit, ','), lambda piece: piece != '')) AS labels
  FROM master_hits LEFT JOIN valid_days ON text = the_date
),
dated_labels AS (SELECT *, unnest(labels) AS label FROM master WHERE day IS NOT NULL),
