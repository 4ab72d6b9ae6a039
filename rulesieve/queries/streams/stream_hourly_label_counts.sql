WITH RECURSIVE
-- with: all_labelled
-- with: hits
-- with: valid_times
SELECT left(time, 13) AS event_hour, label, count(*) AS hits
FROM (SELECT time, unnest(labels) AS label FROM hit_messages JOIN valid_times USING (event_time))
GROUP BY ALL
