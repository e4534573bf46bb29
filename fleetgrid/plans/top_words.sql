WITH counts AS (
  SELECT word, count(*) AS n
  FROM (SELECT unnest(string_split(value, ' ')) AS word FROM notes WHERE value IS NOT NULL) t
  WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 20
