WITH RECURSIVE
-- with: all_labelled
-- with: hits
counted AS (
  SELECT the_date, file_no, count_if(is_stored) AS held, count_if(NOT is_stored) AS fresh
  FROM (SELECT *, true AS is_stored FROM master_hits UNION ALL SELECT *, false FROM hits)
  GROUP BY the_date, file_no, mobile_id, time_slot, date_slot,
    list_sort(list_distinct(list_append(string_split(rule_hit, ','), '')))
)
SELECT the_date, file_no, sum(held)::BIGINT AS stored_rows, sum(fresh)::BIGINT AS fresh_rows,
  sum(least(held, fresh))::BIGINT AS matched_rows, bool_and(held = fresh) AS in_sync
FROM counted GROUP BY ALL
