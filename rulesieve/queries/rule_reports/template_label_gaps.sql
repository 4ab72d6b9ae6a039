WITH RECURSIVE
-- with: all_labelled
shaped AS (
  SELECT regexp_replace(regexp_replace(msg, '【[^】]*】', '', 'g'), '\p{Nd}+', '#', 'g') AS template, labels
  FROM source LEFT JOIN labelled USING (msg) WHERE msg IS NOT NULL
),
counted AS (
  SELECT template, label, count(*) AS messages, count(*) FILTER (list_contains(labels, label)) AS labelled
  FROM shaped JOIN (SELECT DISTINCT template, unnest(labels) AS label FROM shaped) USING (template) GROUP BY ALL
)
SELECT *, labelled / messages AS labelled_share FROM counted WHERE labelled < messages
