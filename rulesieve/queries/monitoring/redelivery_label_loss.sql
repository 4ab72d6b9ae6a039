WITH RECURSIVE
-- with: all_labelled
batches AS (SELECT row_key, min(file_no) AS first_batch, max(file_no) AS latest_batch FROM source GROUP BY row_key),
given AS (
  SELECT row_key, label, list(file_no) AS given_in
  FROM (SELECT row_key, file_no, unnest(labels) AS label FROM source JOIN labelled USING (msg)) GROUP BY ALL
)
SELECT label, count(*) AS messages, count(*) FILTER (first_batch != latest_batch) AS redelivered,
  count(*) FILTER (NOT list_contains(given_in, first_batch)) AS missing_in_first,
  count(*) FILTER (NOT list_contains(given_in, latest_batch)) AS missing_in_latest
FROM given JOIN batches USING (row_key) GROUP BY label
