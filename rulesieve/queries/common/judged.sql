verdicts AS (
  SELECT row_key,
    list_distinct(list_filter(string_split(max_by(true_labels, review_id), ','), lambda piece: piece != '')) AS verdict
  FROM message_reviews WHERE true_labels IS NOT NULL GROUP BY row_key
),
source AS (SELECT DISTINCT row_key, msg, verdict FROM sms_messages JOIN verdicts USING (row_key) WHERE msg IS NOT NULL),
-- with: deployed_rules
judged AS (SELECT msg, verdict, coalesce(labels, []) AS given FROM source LEFT JOIN labelled USING (msg)),
