WITH RECURSIVE
-- with: master
seen AS (SELECT DISTINCT mobile_id, day, label FROM dated_labels WHERE mobile_id != ''),
totals AS (SELECT label AS from_label, count(*) AS occurrences FROM seen GROUP BY ALL),
gaps AS (
  SELECT a.mobile_id, a.day, a.label AS from_label, b.label AS to_label, min(b.day - a.day) AS gap
  FROM seen a JOIN seen b ON a.mobile_id = b.mobile_id AND b.day - a.day BETWEEN 1 AND 30 GROUP BY ALL
),
SELECT from_label, to_label, occurrences, count(*) AS followed, count(DISTINCT mobile_id) AS phones,
  avg(gap) AS mean_gap_days, count(*) / occurrences AS follow_rate
FROM gaps JOIN totals USING (from_label) GROUP BY from_label, to_label, occurrences
