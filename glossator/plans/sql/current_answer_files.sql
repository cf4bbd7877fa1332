-- One row per current answer file: distinct, blank and malformed line counts, lateness, versions.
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
)
SELECT c.system, CAST(c.track AS INTEGER) AS track, c.doc_name, c.submitted_at,
       count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_blank, count(*) FILTER (WHERE bad) AS n_bad,
       c.submitted_at > TIMESTAMPTZ '2019-03-11 00:00:00+00' AS late, any_value(v.n_versions) AS n_versions
FROM checked c JOIN versions v USING (system, track, doc_name)
GROUP BY c.system, c.track, c.doc_name, c.submitted_at
