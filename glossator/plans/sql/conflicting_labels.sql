-- Training texts (trimmed of Unicode white space, lower-cased) that carry two or more languages.
WITH t AS (
  SELECT lower(regexp_replace(text,
           '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
           '', 'g')) AS text, language
  FROM lang_samples WHERE source = 'train' AND language IS NOT NULL AND text IS NOT NULL
)
SELECT text, list_sort(list_distinct(list(language))) AS languages, count(*) AS n_rows
FROM t GROUP BY text HAVING count(DISTINCT language) > 1
