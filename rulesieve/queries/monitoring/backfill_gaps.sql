WITH days AS (SELECT range::DATE::VARCHAR AS the_date FROM range(DATE '2021-01-01', DATE '2022-02-01', INTERVAL 1 DAY)),
batches AS (
  FROM (SELECT the_date, file_no, count(*) AS in_source FROM sms_messages GROUP BY ALL)
  FULL JOIN (SELECT the_date, file_no, count(*) AS in_master FROM master_hits GROUP BY ALL) USING (the_date, file_no)
)
SELECT the_date, coalesce(sum(in_source), 0)::BIGINT AS source_rows, coalesce(sum(in_master), 0)::BIGINT AS stored_rows,
  count(file_no) - count(in_master) AS missing_batches, count(file_no) - count(in_source) AS stale_batches,
  CASE
    WHEN source_rows = 0 AND stored_rows = 0 THEN 'empty'
    WHEN stored_rows = 0 THEN 'never_run'
    WHEN missing_batches > 0 THEN 'incomplete'
    WHEN stale_batches > 0 THEN 'stale'
    ELSE 'done'
  END AS status
FROM days LEFT JOIN batches USING (the_date) GROUP BY the_date
