WITH texts AS (
  SELECT
    row_number() OVER () AS text_no,
    doc_id,
    coalesce(doc_id IN (SELECT doc_id FROM labels WHERE quality = 1 AND toxic = 0), false) AS good,
    regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
target_words AS (SELECT unnest(words) AS word FROM texts WHERE good),
vocabulary AS (
  SELECT word FROM target_words GROUP BY word HAVING count(*) >= 2
  -- A space stands for the boundary of a text, and the empty word for any unknown one.
  UNION ALL VALUES (' '), ('')
),
placed AS (
  SELECT text_no, doc_id, good, unnest(range(len(words) + 2)) AS place, unnest([' '] || words || [' ']) AS word FROM texts
),
tokens AS (SELECT placed.* REPLACE (coalesce(vocabulary.word, '') AS word) FROM placed LEFT JOIN vocabulary USING (word)),
pairs AS (
  SELECT doc_id, good, word, lag(word) OVER (PARTITION BY text_no ORDER BY place) AS context FROM tokens QUALIFY place > 0
),
by_model AS (
  SELECT doc_id, word, context, 'target' AS model, good AS counted FROM pairs
  UNION ALL SELECT doc_id, word, context, 'background', true FROM pairs
),
grams AS (SELECT model, context, word, sum(counted::INT) AS together FROM by_model GROUP BY ALL),
counts AS (
  SELECT
    *,
    sum(together) OVER (PARTITION BY model) AS total,
    greatest(total / nullif((SELECT count(*) FROM pairs WHERE good), 0), 1) AS discount,
    (sum(together) OVER (PARTITION BY model, word) + 1) / (total + (SELECT count(*) FROM vocabulary)) AS alone,
    sum(together) OVER (PARTITION BY model, context) AS after_context
  FROM grams
),
losses AS (
  SELECT
    *,
    sum(least(together, discount)) OVER (PARTITION BY model, context) AS spared,
    -ln(if(after_context = 0, alone, (greatest(together - discount, 0) + spared * alone) / after_context)) AS loss
  FROM counts
)
SELECT
  doc_id,
  count(*) // 2 AS n_tokens,
  avg(loss) FILTER (model = 'target') AS target_loss,
  avg(loss) FILTER (model = 'background') AS background_loss,
  target_loss - background_loss AS score
FROM by_model JOIN losses USING (model, context, word)
GROUP BY doc_id
