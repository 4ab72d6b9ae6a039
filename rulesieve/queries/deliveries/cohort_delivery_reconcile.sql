WITH RECURSIVE
-- with: member_rows
expected AS (
  SELECT DISTINCT row_no, deliveries.file_no AS delivery
  FROM member_rows JOIN (SELECT DISTINCT file_no FROM customer_hits) deliveries ON contains(pt, deliveries.file_no)
  WHERE delivered
),
both_sides AS (
  SELECT *, true AS is_stored FROM customer_hits
  UNION ALL
  SELECT mobile_id, time_slot, date_slot, rule_hit, the_date, delivery, false FROM master JOIN expected USING (row_no)
),
counted AS (
  SELECT file_no, day, count_if(is_stored) AS held, count_if(NOT is_stored) AS wanted
  FROM both_sides JOIN valid_days ON text = the_date
  GROUP BY file_no, day, the_date, mobile_id, time_slot, date_slot,
    list_sort(list_distinct(list_append(string_split(rule_hit, ','), '')))
)
SELECT file_no, strftime(day, '%Y-%m') AS year_month, sum(held)::BIGINT AS stored_rows,
  sum(wanted)::BIGINT AS expected_rows, sum(greatest(wanted - held, 0))::BIGINT AS missing_rows,
  sum(greatest(held - wanted, 0))::BIGINT AS surplus_rows
FROM counted GROUP BY ALL
