WITH RECURSIVE
-- with: member_rows
judged AS (
  SELECT pt, bool_or(delivered) AS delivered, bool_or(age BETWEEN 0 AND 219) AS due FROM member_rows GROUP BY pt, row_no
)
SELECT pt, count(*) FILTER (delivered) AS delivered_rows, count(*) FILTER (due) AS due_rows,
  count(*) FILTER (delivered AND NOT due) AS leaked_rows, count(*) FILTER (due AND NOT delivered) AS omitted_rows
FROM (SELECT DISTINCT pt FROM members) LEFT JOIN judged USING (pt) GROUP BY pt
