WITH RECURSIVE
running AS (
  SELECT *, row_number() OVER (ORDER BY rule_level, id)::INT AS run_order
  FROM label_rules WHERE is_active = 1 AND rule_level IN (1, 2)
),
rules AS (
  SELECT r.rule_id, r.run_order, r.rule_level, r.class_label_en, parent.class_label_en AS parent_label
  FROM running r LEFT JOIN running parent ON parent.rule_id = r.upper_id AND r.rule_level = 2
),
reached AS (
  FROM rules WHERE rule_level = 1
  UNION
  SELECT r.* FROM rules r JOIN reached o ON o.class_label_en = r.parent_label AND o.run_order < r.run_order
)
SELECT *,
  CASE rule_level WHEN 2 THEN (
    SELECT coalesce(string_agg(o.rule_id, ',' ORDER BY o.run_order), '') FROM rules o
    WHERE o.class_label_en = r.parent_label AND o.run_order < r.run_order
  ) END AS openers,
  rule_id IN (SELECT rule_id FROM reached) AS reachable
FROM rules r
