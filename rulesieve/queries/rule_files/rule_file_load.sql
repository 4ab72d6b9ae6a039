WITH RECURSIVE
-- with: draft
SELECT * FROM draft
