SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM notes WHERE value IS NOT NULL) t
WHERE word <> '' GROUP BY word
