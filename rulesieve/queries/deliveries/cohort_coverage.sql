WITH RECURSIVE
-- with: member_rows
sizes AS (SELECT pt, count(DISTINCT mobile_id) AS cohort_phones FROM members GROUP BY pt),
extracted AS (
  SELECT pt, row_no, mobile_id, unnest(list_append(labels, '')) AS label FROM member_rows WHERE delivered
  UNION ALL SELECT pt, NULL, NULL, '' FROM sizes
)
SELECT pt, label, count(DISTINCT row_no) AS hit_rows, count(DISTINCT mobile_id) AS matched_phones, cohort_phones,
  matched_phones / cohort_phones AS match_rate
FROM extracted JOIN sizes USING (pt) GROUP BY pt, label, cohort_phones
