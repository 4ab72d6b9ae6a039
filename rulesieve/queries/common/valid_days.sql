-- Every date text of the tables that names a real day as yyyy-M-d.
valid_days AS (
  SELECT text, try_strptime(text, '%Y-%m-%d')::DATE AS day
  FROM (
    SELECT the_date AS text FROM sms_messages
    UNION SELECT the_date FROM customer_messages
    UNION SELECT the_date FROM master_hits
    UNION SELECT the_date FROM customer_hits
    UNION SELECT back_date FROM cohort_members
  )
  WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND day >= DATE '0001-01-01'
),
