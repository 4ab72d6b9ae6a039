valid_times AS (
  SELECT DISTINCT event_time, left(event_time, 19) AS time, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS moment
  FROM sms_messages
  WHERE regexp_full_match(event_time, '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}(\.[0-9]+)?')
    AND moment >= DATE '0001-01-01'
),
