-- with: valid_days
slotted AS (
  SELECT source.*, day, (isodow(day) >= 6)::INT::VARCHAR AS date_slot,
    CASE
      WHEN substr(event_time, 12) >= '18:00:01' THEN 't4'
      WHEN substr(event_time, 12) >= '12:00:01' THEN 't3'
      WHEN substr(event_time, 12) >= '06:00:01' THEN 't2'
      WHEN event_time IS NOT NULL THEN 't1'
    END AS time_slot
  FROM source LEFT JOIN valid_days ON text = the_date
),
