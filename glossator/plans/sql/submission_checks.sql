-- Per system and track: current files, files on unknown documents, files with malformed lines,
-- corpus documents without a file, and whether the submission is clean.
WITH l AS (SELECT DISTINCT * FROM answer_lines),
versions AS (
  SELECT system, track, doc_name, count(DISTINCT submitted_at) AS n_versions FROM l GROUP BY ALL
),
cur AS (
  SELECT *, rtrim(regexp_replace(line, '^\x{FEFF}', ''), ' ' || chr(9) || chr(13) || chr(10)) AS txt
  FROM (SELECT *, max(submitted_at) OVER (PARTITION BY system, track, doc_name) AS latest FROM l)
  WHERE submitted_at = latest
),
b AS (
  SELECT *, txt = '' AS blank,
         coalesce(lag(txt = '') OVER (PARTITION BY system, track, doc_name, submitted_at ORDER BY line_no), true)
           AS prev_blank
  FROM cur
),
blocks AS (
  SELECT *, sum(CASE WHEN NOT blank AND prev_blank THEN 1 ELSE 0 END)
              OVER (PARTITION BY system, track, doc_name, submitted_at ORDER BY line_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_no
  FROM b
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY system, track, doc_name, submitted_at, block_no, blank
                               ORDER BY line_no) - 1 AS in_block,
         string_split(txt, ' ') AS parts,
         length(txt) - length(replace(txt, ':', '')) AS colons
  FROM blocks
),
checked AS (
  SELECT *, NOT blank AND CASE
      WHEN track = 1 THEN NOT (len(parts) = 3 AND lower(parts[1]) IN ('per', 'org', 'loc', 'locorg')
                               AND regexp_full_match(parts[2], '[0-9]+') AND regexp_full_match(parts[3], '[0-9]+'))
      WHEN track = 2 THEN in_block > 0 AND colons < 1
      WHEN track = 3 THEN in_block > 0 AND colons <> 1
      ELSE false END AS bad
  FROM ranked
),
files AS (
  SELECT system, track, doc_name, count(*) FILTER (WHERE bad) AS n_bad
  FROM checked GROUP BY system, track, doc_name
),
per AS (
  SELECT f.system, f.track, count(*) AS n_files,
         count(*) FILTER (WHERE d.doc_name IS NULL) AS n_unknown_docs,
         count(*) FILTER (WHERE f.n_bad > 0) AS n_bad_files,
         count(*) FILTER (WHERE d.doc_name IS NOT NULL) AS n_known
  FROM files f LEFT JOIN corpus_docs d ON d.doc_name = f.doc_name
  GROUP BY f.system, f.track
),
grid AS (
  SELECT system, unnest([1, 2, 3]) AS track FROM (SELECT DISTINCT system FROM answer_lines)
)
SELECT g.system, CAST(g.track AS INTEGER) AS track, CAST(coalesce(n_files, 0) AS BIGINT) AS n_files,
       CAST(coalesce(n_unknown_docs, 0) AS BIGINT) AS n_unknown_docs,
       CAST(coalesce(n_bad_files, 0) AS BIGINT) AS n_bad_files,
       CAST((SELECT count(*) FROM corpus_docs) - coalesce(n_known, 0) AS BIGINT) AS n_missing_docs,
       coalesce(n_files, 0) > 0 AND coalesce(n_bad_files, 0) = 0 AS ok
FROM grid g LEFT JOIN per p ON p.system = g.system AND p.track = g.track
