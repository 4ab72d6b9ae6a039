WITH RECURSIVE
-- with: valid_days
-- with: members
listed AS (
  SELECT pt, count(*) AS listed_rows, count(*) FILTER (coalesce(mobile_id, '') = '') AS no_id_rows,
    count(*) FILTER (mobile_id != '' AND day IS NULL) AS bad_date_rows
  FROM cohort_members LEFT JOIN valid_days ON text = back_date GROUP BY pt
),
phones AS (
  SELECT pt, mobile_id, count(*) AS dates, min(back_date) AS earliest, max(back_date) AS latest
  FROM members GROUP BY ALL
)
SELECT pt, listed_rows, no_id_rows, bad_date_rows, count(mobile_id) AS phones,
  count(*) FILTER (dates > 1) AS multi_date_phones, min(earliest) - 220 AS start_date, max(latest) AS end_date
FROM listed LEFT JOIN phones USING (pt) GROUP BY ALL
