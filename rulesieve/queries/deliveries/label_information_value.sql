WITH RECURSIVE
-- with: member_rows
cases AS (
  SELECT *, EXISTS (
    FROM dated_labels d WHERE d.mobile_id = m.mobile_id AND label = 'arrears' AND day - back_date BETWEEN 1 AND 60
  ) AS bad
  FROM members m WHERE back_date + 60 <= (SELECT max(day) FROM master)
),
history AS (
  SELECT pt, mobile_id, back_date, label, count(*) AS hits
  FROM (SELECT *, unnest(labels) AS label FROM member_rows WHERE age BETWEEN 0 AND 219)
  SEMI JOIN cases USING (pt, mobile_id, back_date) GROUP BY ALL
),
bins AS (
  SELECT pt, label, least(coalesce(hits, 0), 3)::INT AS hit_bin,
    count(*) FILTER (bad) AS bad_cases, count(*) FILTER (NOT bad) AS good_cases
  FROM cases JOIN (SELECT DISTINCT pt, label FROM history) USING (pt)
  LEFT JOIN history USING (pt, mobile_id, back_date, label) GROUP BY ALL
),
shares AS (
  SELECT *, (bad_cases + 0.5) / sum(bad_cases + 0.5) OVER (PARTITION BY pt, label) AS bad_share,
    (good_cases + 0.5) / sum(good_cases + 0.5) OVER (PARTITION BY pt, label) AS good_share
  FROM bins
),
SELECT pt, label, hit_bin, bad_cases, good_cases, ln(bad_share / good_share) AS weight_of_evidence,
  sum(ln(bad_share / good_share) * (bad_share - good_share)) OVER (PARTITION BY pt, label) AS information_value
FROM shares
