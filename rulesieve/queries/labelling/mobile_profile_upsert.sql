WITH RECURSIVE
source AS (FROM sms_messages ANTI JOIN master_hits USING (the_date, file_no)),
-- with: deployed_rules
-- with: hits
both_sides AS (
  SELECT *, unnest(list_distinct(string_split(rule_hit, ','))) AS label FROM (FROM master_hits UNION ALL FROM hits)
)
SELECT mobile_id, label, count(*) AS hits, count(*) FILTER (date_slot = '1') AS weekend_hits,
  min(day) AS first_day, max(day) AS last_day
FROM both_sides JOIN valid_days ON text = the_date
WHERE mobile_id != '' AND label != ''
GROUP BY mobile_id, label
