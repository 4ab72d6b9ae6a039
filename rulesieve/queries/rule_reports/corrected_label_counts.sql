WITH RECURSIVE
-- with: all_labelled
verdicts AS (
  SELECT row_key, string_split(max_by(true_labels, review_id), ',') AS verdict
  FROM message_reviews WHERE true_labels IS NOT NULL GROUP BY row_key
),
messages AS (
  SELECT row_key, verdict, flatten(list(coalesce(labels, []))) AS given
  FROM source LEFT JOIN labelled USING (msg) LEFT JOIN verdicts USING (row_key) WHERE msg IS NOT NULL GROUP BY ALL
),
errors AS (
  SELECT label, list_contains(given, label) AS is_given, list_contains(verdict, label)::INT - is_given::INT AS missed
  FROM messages, (SELECT DISTINCT unnest(given || coalesce(verdict, [])) AS label FROM messages) WHERE label != ''
)
SELECT label, count(*) FILTER (is_given) AS labelled_messages, count(*) FILTER (missed = -1) AS false_hits,
  count(*) FILTER (missed = 1) AS misses, labelled_messages + count(*) * avg(missed) AS estimated_messages,
  count(*) * sqrt((1 - count(missed) / count(*)) * var_samp(missed) / count(missed)) AS standard_error
FROM errors GROUP BY label
