WITH answers AS (
  SELECT row_key, reviewer, list_sort(list_distinct(
    list_filter(string_split(max_by(true_labels, review_id), ','), lambda piece: piece != '')
  )) AS answer
  FROM message_reviews WHERE true_labels IS NOT NULL AND reviewer != '' GROUP BY row_key, reviewer
)
SELECT own.reviewer, count(DISTINCT own.row_key) AS checked_messages, count(other.reviewer) AS comparisons,
  count(*) FILTER (own.answer = other.answer) AS agreements, agreements / nullif(comparisons, 0) AS agreement_rate
FROM answers own LEFT JOIN answers other ON own.row_key = other.row_key AND own.reviewer != other.reviewer
GROUP BY own.reviewer
