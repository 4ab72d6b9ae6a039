WITH RECURSIVE
-- with: all_labelled
-- with: hits
SELECT * FROM hits
