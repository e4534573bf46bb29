SELECT * FROM fixes
WHERE lon >= 113.40 AND lon <= 113.60 AND lat >= 34.70 AND lat <= 34.85
