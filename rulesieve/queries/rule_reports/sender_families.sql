WITH RECURSIVE
uses AS (SELECT DISTINCT app_name, main_call_no FROM sms_messages WHERE app_name != '' AND main_call_no != ''),
links AS (SELECT DISTINCT a.app_name AS name, b.app_name AS other FROM uses a JOIN uses b USING (main_call_no)),
connected AS (
  FROM links
  UNION
  SELECT connected.name, links.other FROM connected JOIN links ON links.name = connected.other
),
named AS (SELECT name AS app_name, min(other) AS family_name FROM connected GROUP BY name),
families AS (
  SELECT family_name, count(DISTINCT app_name) AS family_size, count(DISTINCT main_call_no) AS family_numbers
  FROM named JOIN uses USING (app_name) GROUP BY family_name
)
SELECT app_name, family_name, family_size, family_numbers FROM named JOIN families USING (family_name)
