-- Track-1 answer records of current files, up to the first invalid line of each file.
WITH l AS (SELECT DISTINCT * FROM answer_lines WHERE track = 1),
cur AS (
  SELECT *, rtrim(regexp_replace(line, '^\x{FEFF}', ''), ' ' || chr(9) || chr(13) || chr(10)) AS txt
  FROM (SELECT *, max(submitted_at) OVER (PARTITION BY system, track, doc_name) AS latest FROM l)
  WHERE submitted_at = latest
),
v AS (
  SELECT *, string_split(txt, ' ') AS parts FROM cur WHERE txt <> ''
),
checked AS (
  SELECT *, (len(parts) = 3 AND lower(parts[1]) IN ('per', 'org', 'loc', 'locorg')
             AND regexp_full_match(parts[2], '[0-9]+') AND regexp_full_match(parts[3], '[0-9]+')) AS valid
  FROM v
),
cut AS (
  SELECT *, min(CASE WHEN NOT valid THEN line_no END) OVER (PARTITION BY system, doc_name, submitted_at) AS first_bad
  FROM checked
),
kept AS (
  SELECT * FROM cut WHERE valid AND (first_bad IS NULL OR line_no < first_bad)
)
SELECT system, doc_name,
       CAST(row_number() OVER (PARTITION BY system, doc_name, submitted_at ORDER BY line_no) - 1 AS INTEGER) AS ord,
       lower(parts[1]) AS tag, TRY_CAST(parts[2] AS INTEGER) AS start, TRY_CAST(parts[3] AS INTEGER) AS length
FROM kept
