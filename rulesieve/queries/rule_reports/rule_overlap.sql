WITH RECURSIVE
-- with: all_labelled
weighted AS (SELECT msg, rule_id, count(*) AS copies FROM source JOIN fired USING (msg) GROUP BY ALL),
sized AS (SELECT *, sum(copies) OVER (PARTITION BY rule_id)::BIGINT AS total FROM weighted)
SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, a.total AS a_rows, b.total AS b_rows,
  sum(a.copies)::BIGINT AS both_rows, both_rows / (a.total + b.total - both_rows) AS jaccard,
  CASE
    WHEN both_rows = a.total AND both_rows = b.total THEN 'same'
    WHEN both_rows = a.total THEN 'a_within_b'
    WHEN both_rows = b.total THEN 'b_within_a'
    ELSE 'partial'
  END AS relation
FROM sized a JOIN sized b ON a.msg = b.msg AND a.rule_id < b.rule_id
GROUP BY a.rule_id, b.rule_id, a.total, b.total
