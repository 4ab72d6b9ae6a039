WITH RECURSIVE
-- with: master
cells AS (
  SELECT label, mobile_id, strftime(day, '%Y-%m') AS month, coalesce(time_slot, 'unknown') AS slot, date_slot AS weekend
  FROM dated_labels
)
SELECT label, coalesce(month, 'all') AS year_month, coalesce(slot, 'all') AS time_slot,
  coalesce(weekend, 'all') AS date_slot, count(*) AS hits, count(DISTINCT nullif(mobile_id, '')) AS phones
FROM cells GROUP BY label, CUBE (month, slot, weekend)
