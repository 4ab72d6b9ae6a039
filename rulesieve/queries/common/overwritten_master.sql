-- with: hits
target AS (FROM master_hits ANTI JOIN hits USING (the_date, file_no) UNION ALL FROM hits),
