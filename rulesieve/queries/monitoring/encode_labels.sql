WITH RECURSIVE
-- with: master
coded AS (
  SELECT row_no, string_agg(DISTINCT label_code, ',' ORDER BY label_code) AS codes,
    string_agg(label_name, ',' ORDER BY label_name) FILTER (label_code IS NULL) AS unmapped
  FROM (SELECT row_no, unnest(labels) AS label_name FROM master) LEFT JOIN label_codes USING (label_name)
  GROUP BY row_no
)
SELECT mobile_id, time_slot, date_slot, coalesce(codes, '') AS codes, coalesce(unmapped, '') AS unmapped,
  the_date, file_no
FROM master LEFT JOIN coded USING (row_no)
