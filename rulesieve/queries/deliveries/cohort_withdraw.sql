WITH deliveries AS (
  SELECT file_no, NOT EXISTS (FROM cohort_members WHERE contains(pt, file_no)) AS withdrawn,
    count(DISTINCT the_date) AS dates_before, count(*) AS rows_before
  FROM customer_hits GROUP BY file_no
)
SELECT *, CASE WHEN withdrawn THEN 0 ELSE rows_before END AS rows_after FROM deliveries
