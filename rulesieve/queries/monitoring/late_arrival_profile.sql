WITH RECURSIVE
-- with: valid_days
first_loads AS (
  SELECT day, min(try_strptime(regexp_extract(file_no, '^merge_([0-9]{8})_', 1), '%Y%m%d')::DATE) AS loaded
  FROM sms_messages JOIN valid_days ON text = the_date GROUP BY row_key, day HAVING loaded IS NOT NULL
),
lags AS (
  SELECT strftime(day, '%Y-%m') AS year_month, (loaded - day)::INT AS lag_days, count(*) AS messages
  FROM first_loads GROUP BY ALL
)
SELECT *,
  sum(messages) OVER (PARTITION BY year_month ORDER BY lag_days) / sum(messages) OVER (PARTITION BY year_month)
    AS arrived_share
FROM lags
