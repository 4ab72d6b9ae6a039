WITH RECURSIVE
-- with: all_labelled
shapes AS (
  SELECT regexp_replace(regexp_replace(msg, '【[^】]*】', '', 'g'), '\p{Nd}+', '#', 'g') AS template,
    count(*) AS messages, count(DISTINCT nullif(mobile_id, '')) AS phones
  FROM source ANTI JOIN fired USING (msg) WHERE msg IS NOT NULL GROUP BY template
)
SELECT row_number() OVER (ORDER BY messages DESC, template)::INT AS place, * FROM shapes QUALIFY place <= 200
