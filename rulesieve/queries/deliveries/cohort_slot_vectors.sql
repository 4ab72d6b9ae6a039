WITH RECURSIVE
-- with: member_rows
features AS (
  SELECT pt, mobile_id, back_date, concat_ws('_', label_code, time_slot, date_slot) AS name, count(*) AS hits
  FROM (SELECT *, unnest(labels) AS label_name FROM member_rows WHERE delivered AND time_slot IS NOT NULL)
  JOIN label_codes USING (label_name) GROUP BY ALL
)
SELECT pt, mobile_id, back_date,
  coalesce(list(name ORDER BY name) FILTER (name IS NOT NULL), []) AS feature_names,
  coalesce(list(hits ORDER BY name) FILTER (name IS NOT NULL), []) AS feature_counts
FROM members LEFT JOIN features USING (pt, mobile_id, back_date) GROUP BY ALL
