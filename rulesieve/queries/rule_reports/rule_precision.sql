WITH RECURSIVE
-- with: judged
counts AS (
  SELECT rule_id, count(*) AS n,
    count(*) FILTER (list_has_all(verdict || [''], string_split(class_label_en, ','))) AS k, k / n AS p
  FROM source JOIN fired USING (msg) GROUP BY rule_id
),
SELECT rule_id, coalesce(n, 0) AS checked_hits, coalesce(k, 0) AS confirmed_hits, p AS precision_rate,
  round((p + 3.8416 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n), 6)
    AS precision_at_least
FROM rules LEFT JOIN counts USING (rule_id)
