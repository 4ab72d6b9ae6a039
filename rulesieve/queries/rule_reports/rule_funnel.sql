WITH RECURSIVE
-- with: all_labelled
SELECT rule_id, count(msg) AS after_forward_1, count(*) FILTER (forward_2) AS after_forward_2,
  count(*) FILTER (forward_2 AND forward_3) AS after_forward_3,
  count(*) FILTER (forward_2 AND forward_3 AND backward) AS after_backward, count(fired.run_order) AS fired
FROM rules LEFT JOIN (source JOIN tested USING (msg)) USING (rule_id) LEFT JOIN fired USING (msg, rule_id)
GROUP BY rule_id
