WITH RECURSIVE
-- with: draft
kept AS (
  FROM draft WHERE is_active = 1 AND rule_level IN (1, 2) AND rule_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY line_no) = 1
),
settled AS (
  SELECT rule_id, CASE rule_level WHEN 1 THEN 'rooted' ELSE 'broken' END AS status,
    CASE rule_level WHEN 1 THEN rule_id END AS root_id, CASE rule_level WHEN 1 THEN 0 END AS depth
  FROM kept child WHERE rule_level = 1 OR NOT EXISTS (FROM kept WHERE rule_id = child.upper_id)
  UNION ALL
  SELECT kept.rule_id, status, root_id, depth + 1
  FROM kept JOIN settled ON upper_id = settled.rule_id AND rule_level = 2
)
SELECT rule_id, coalesce(status, 'cyclic') AS status, root_id, depth FROM kept LEFT JOIN settled USING (rule_id)
