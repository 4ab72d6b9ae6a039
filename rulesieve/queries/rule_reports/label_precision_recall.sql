WITH RECURSIVE
-- with: judged
SELECT label, count(*) FILTER (list_contains(given, label) AND list_contains(verdict, label)) AS true_hits,
  count(*) FILTER (NOT list_contains(verdict, label)) AS false_hits,
  count(*) FILTER (NOT list_contains(given, label)) AS misses,
  true_hits / nullif(true_hits + false_hits, 0) AS precision_rate,
  true_hits / nullif(true_hits + misses, 0) AS recall_rate
FROM (SELECT *, unnest(list_distinct(given || verdict)) AS label FROM judged) GROUP BY label
