WITH RECURSIVE
-- with: all_labelled
trials AS (SELECT msg, rule_id AS silenced FROM fired),
still_fired AS (
  SELECT silenced, p.* FROM trials JOIN passed p USING (msg) WHERE rule_level = 1 AND rule_id != silenced
  UNION
  SELECT silenced, p.* FROM passed p JOIN still_fired f
    ON f.msg = p.msg AND f.class_label_en = p.parent_label AND f.run_order < p.run_order AND p.rule_id != silenced
),
remaining AS (
  SELECT msg, silenced, count(DISTINCT label) AS kept
  FROM (SELECT *, unnest(string_split(class_label_en, ',')) AS label FROM still_fired) WHERE label != '' GROUP BY ALL
),
losses AS (
  SELECT silenced AS rule_id, kept, coalesce(len(labels), 0) - coalesce(kept, 0) AS lost
  FROM source JOIN trials USING (msg) LEFT JOIN labelled USING (msg) LEFT JOIN remaining USING (msg, silenced)
)
SELECT rule_id, count(lost) AS fired, count(*) FILTER (lost > 0) AS changed_rows,
  count(*) FILTER (lost > 0 AND kept IS NULL) AS emptied_rows, coalesce(sum(lost), 0)::BIGINT AS lost_labels
FROM rules LEFT JOIN losses USING (rule_id) GROUP BY rule_id
