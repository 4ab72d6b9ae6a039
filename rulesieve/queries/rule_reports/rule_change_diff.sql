WITH RECURSIVE
source AS (FROM sms_messages),
-- with: both_releases
compared AS (
  SELECT msg, coalesce(any_value(labels) FILTER (rule_set = 'current'), []) AS before,
    coalesce(any_value(labels) FILTER (rule_set = 'next'), []) AS after
  FROM labelled GROUP BY msg
)
SELECT DISTINCT row_key, msg, array_to_string(before, ',') AS old_labels, array_to_string(after, ',') AS new_labels,
  array_to_string(list_filter(after, lambda label: NOT list_contains(before, label)), ',') AS gained,
  array_to_string(list_filter(before, lambda label: NOT list_contains(after, label)), ',') AS lost
FROM source JOIN compared USING (msg) WHERE before != after
