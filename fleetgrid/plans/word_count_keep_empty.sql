SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(rtrim(value, ' '), ' ')) AS word FROM notes
      WHERE value IS NOT NULL AND (value = '' OR NOT regexp_full_match(value, ' +'))) t
GROUP BY word
