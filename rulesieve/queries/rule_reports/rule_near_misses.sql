WITH RECURSIVE
-- with: all_labelled
failures AS (
  SELECT msg, rule_id, concat_ws(
    ',',
    CASE WHEN NOT forward_2 THEN 'forward_2' END,
    CASE WHEN NOT forward_3 THEN 'forward_3' END,
    CASE WHEN NOT backward THEN 'backward' END,
    CASE WHEN rule_level = 2 AND NOT EXISTS (
      FROM fired f WHERE f.msg = t.msg AND f.class_label_en = t.parent_label AND f.run_order < t.run_order
    ) THEN 'parent' END
  ) AS failed_test
  FROM tested t
)
SELECT DISTINCT row_key, msg, rule_id, failed_test FROM source JOIN failures USING (msg)
WHERE failed_test != '' AND NOT contains(failed_test, ',')
