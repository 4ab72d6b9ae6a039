WITH RECURSIVE
-- with: all_labelled
-- with: hits
-- with: valid_times
SELECT mobile_id, count(*) AS hits,
  array_to_string(list_sort(list_distinct(flatten(list(labels)))), ',') AS labels_seen,
  max(time) AS last_time, last(rule_hit ORDER BY time, rule_hit) AS last_rule_hit
FROM hit_messages JOIN valid_times USING (event_time) WHERE mobile_id != '' GROUP BY mobile_id
