WITH RECURSIVE
-- with: landings
pending AS (SELECT DISTINCT the_date, file_no FROM landings WHERE finished_at IS NULL),
source AS (FROM sms_messages SEMI JOIN pending USING (the_date, file_no)),
-- with: deployed_rules
-- with: overwritten_master
SELECT the_date, file_no,
  (SELECT count(*) FROM source r WHERE r.the_date = p.the_date AND r.file_no = p.file_no) AS source_rows,
  (SELECT count(*) FROM hits r WHERE r.the_date = p.the_date AND r.file_no = p.file_no) AS hit_rows,
  (SELECT count(*) FROM target r WHERE r.the_date = p.the_date AND r.file_no = p.file_no) AS target_rows
FROM pending p
