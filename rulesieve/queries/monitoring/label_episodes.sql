WITH RECURSIVE
-- with: master
daily AS (SELECT mobile_id, label, day, count(*) AS hits FROM dated_labels WHERE mobile_id != '' GROUP BY ALL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY mobile_id, label ORDER BY day) AS gap FROM daily),
numbered AS (
  SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY mobile_id, label ORDER BY day) AS episode FROM gaps
)
SELECT mobile_id, label, min(day) AS first_day, max(day) AS last_day, count(*) AS active_days, sum(hits)::BIGINT AS hits
FROM numbered GROUP BY mobile_id, label, episode
