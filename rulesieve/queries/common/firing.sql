-- The cascade of rule_rows on the texts of source. DuckDB's patterns lack Unicode shorthands, four-digit
-- escapes, look-behind, and a dollar that also matches before a last line feed. So those are rewritten:
-- a look-behind where it opens the pattern, and a dollar where it closes it.
running AS (
  SELECT r.*, parent.class_label_en AS parent_label,
    row_number() OVER (PARTITION BY r.rule_set ORDER BY r.rule_level, r.id) AS run_order
  FROM rule_rows r
  LEFT JOIN rule_rows parent
    ON parent.rule_set = r.rule_set AND parent.rule_id = r.upper_id
    AND parent.is_active = 1 AND parent.rule_level IN (1, 2)
  WHERE r.is_active = 1 AND r.rule_level IN (1, 2)
),
rules AS MATERIALIZED (
  SELECT *, list_transform(
    [
      level_1_forward_rule_content, level_2_forward_rule_content, level_3_forward_rule_content,
      nullif(level_1_backward_rule_content, '.')
    ],
    lambda p: regexp_replace(
      regexp_replace(regexp_replace(p, '\\u(\w{4})', '\\x{\1}', 'g'), '^\(\?<!\[(.*?)\]\)', '(?:^|[^\1])'),
      '([^\\])\$$', '\1\\n?$'
    )
  ) AS ascii_patterns,
  list_transform(
    ascii_patterns, lambda p: replace(replace(p, '\d', '\p{Nd}'), '\s', '[\t-\r\x1c-\x1f\x85\p{Z}]')
  ) AS patterns
  FROM running
),
-- A pattern is compiled for every row, and Unicode classes compile slowly, so only texts that need them get them.
texts AS (SELECT DISTINCT msg, regexp_matches(msg, '[^\P{Nd}0-9]|[^\P{Z} ]|[\v\x1c-\x1f\x85]') AS unusual FROM source),
tested AS MATERIALIZED (
  SELECT msg, rule_set, rule_id, rule_level, run_order, class_label_en, parent_label,
    regexp_matches(msg, if(unusual, patterns[2], ascii_patterns[2])) AS forward_2,
    regexp_matches(msg, if(unusual, patterns[3], ascii_patterns[3])) AS forward_3,
    NOT coalesce(regexp_matches(msg, if(unusual, patterns[4], ascii_patterns[4])), false) AS backward
  FROM texts JOIN rules ON regexp_matches(msg, if(unusual, patterns[1], ascii_patterns[1]))
),
passed AS (
  SELECT * EXCLUDE (forward_2, forward_3, backward) FROM tested WHERE forward_2 AND forward_3 AND backward
),
fired AS (
  SELECT * FROM passed WHERE rule_level = 1
  UNION
  SELECT p.* FROM passed p JOIN fired f
    ON (f.msg, f.rule_set, f.class_label_en) = (p.msg, p.rule_set, p.parent_label) AND f.run_order < p.run_order
),
labelled AS (
  SELECT msg, rule_set, list_sort(list_distinct(flatten(list(string_split(class_label_en, ','))))) AS pieces,
    array_to_string(pieces, ',') AS rule_hit, list_filter(pieces, lambda piece: piece != '') AS labels
  FROM fired GROUP BY msg, rule_set HAVING rule_hit != ''
),
