members AS (
  SELECT DISTINCT pt, mobile_id, day AS back_date
  FROM cohort_members JOIN valid_days ON text = cohort_members.back_date
  WHERE mobile_id != ''
),
