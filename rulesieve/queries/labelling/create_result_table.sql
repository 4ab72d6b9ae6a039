SELECT 1 AS column_no, 'mobile_id' AS column_name, 'string' AS data_type, false AS is_partition,
  count(mobile_id) AS filled_rows, count(DISTINCT mobile_id) AS distinct_values
FROM master_hits
UNION ALL SELECT 2, 'time_slot', 'string', false, count(time_slot), count(DISTINCT time_slot) FROM master_hits
UNION ALL SELECT 3, 'date_slot', 'string', false, count(date_slot), count(DISTINCT date_slot) FROM master_hits
UNION ALL SELECT 4, 'rule_hit', 'string', false, count(rule_hit), count(DISTINCT rule_hit) FROM master_hits
UNION ALL SELECT 5, 'the_date', 'string', true, count(the_date), count(DISTINCT the_date) FROM master_hits
UNION ALL SELECT 6, 'file_no', 'string', true, count(file_no), count(DISTINCT file_no) FROM master_hits
