-- Track-1 precision, recall and F1 when an answer counts only if tag, start and length equal a gold mention's.
WITH failed AS (
  SELECT doc_id FROM doc_mentions
  WHERE type NOT IN ('Person', 'Organization', 'Org', 'LocOrg', 'Location', 'Project')
  UNION
  SELECT m.doc_id FROM (SELECT doc_id, unnest(span_ids) AS span_id FROM doc_mentions) m
  LEFT JOIN doc_spans s ON s.doc_id = m.doc_id AND s.span_id = m.span_id WHERE s.span_id IS NULL
  UNION
  SELECT e.doc_id FROM (SELECT doc_id, unnest(member_ids) AS ref_id FROM doc_entities) e
  WHERE NOT EXISTS (SELECT 1 FROM doc_mentions m WHERE m.doc_id = e.doc_id AND m.mention_id = e.ref_id)
    AND NOT EXISTS (SELECT 1 FROM doc_spans s WHERE s.doc_id = e.doc_id AND s.span_id = e.ref_id)
),
m AS (
  SELECT mention_id, doc_id,
         CASE type WHEN 'Person' THEN 'per' WHEN 'Organization' THEN 'org' WHEN 'Org' THEN 'org'
                   WHEN 'LocOrg' THEN 'locorg' WHEN 'Location' THEN 'loc' END AS tag,
         unnest(span_ids) AS span_id
  FROM doc_mentions WHERE doc_id NOT IN (SELECT doc_id FROM failed)
),
mt AS (
  SELECT m.mention_id, m.doc_id, m.tag, unnest(s.token_ids) AS token_id
  FROM m JOIN doc_spans s ON s.doc_id = m.doc_id AND s.span_id = m.span_id WHERE m.tag IS NOT NULL
),
gold AS (
  SELECT DISTINCT d.doc_name, g.tag, g.xs AS start, g.xe - g.xs AS length
  FROM (SELECT mt.mention_id, mt.doc_id, mt.tag, min(t.start) AS xs, max(t.start + t.length) AS xe
        FROM mt JOIN doc_tokens t ON t.token_id = mt.token_id AND t.doc_id = mt.doc_id
        GROUP BY mt.mention_id, mt.doc_id, mt.tag) g
  JOIN corpus_docs d ON d.doc_id = g.doc_id
),
l AS (SELECT DISTINCT * FROM answer_lines WHERE track = 1),
cur AS (
  SELECT *, rtrim(regexp_replace(line, '^\x{FEFF}', ''), ' ' || chr(9) || chr(13) || chr(10)) AS txt
  FROM (SELECT *, max(submitted_at) OVER (PARTITION BY system, track, doc_name) AS latest FROM l)
  WHERE submitted_at = latest
),
answered AS (SELECT DISTINCT system, doc_name FROM cur),
checked AS (
  SELECT *, (len(parts) = 3 AND lower(parts[1]) IN ('per', 'org', 'loc', 'locorg')
             AND regexp_full_match(parts[2], '[0-9]+') AND regexp_full_match(parts[3], '[0-9]+')) AS valid
  FROM (SELECT *, string_split(txt, ' ') AS parts FROM cur WHERE txt <> '')
),
cut AS (
  SELECT *, min(CASE WHEN NOT valid THEN line_no END) OVER (PARTITION BY system, doc_name, submitted_at) AS first_bad
  FROM checked
),
resp AS (
  SELECT DISTINCT system, doc_name, lower(parts[1]) AS tag, TRY_CAST(parts[2] AS INTEGER) AS start,
         TRY_CAST(parts[3] AS INTEGER) AS length
  FROM cut WHERE valid AND (first_bad IS NULL OR line_no < first_bad)
),
grid AS (
  SELECT system, unnest(['per', 'org', 'loc', 'locorg']) AS tag FROM (SELECT DISTINCT system FROM answered)
),
counts AS (
  SELECT g.system, g.tag,
         (SELECT count(*) FROM resp r JOIN gold USING (doc_name, tag, start, length)
          WHERE r.system = g.system AND r.tag = g.tag) AS tp,
         (SELECT count(*) FROM gold JOIN answered a USING (doc_name) WHERE a.system = g.system AND gold.tag = g.tag)
           AS n_gold,
         (SELECT count(*) FROM resp r WHERE r.system = g.system AND r.tag = g.tag) AS n_response
  FROM grid g
),
rows_ AS (
  SELECT system, tag, tp, n_gold, n_response FROM counts
  UNION ALL
  SELECT system, 'overall', sum(tp), sum(n_gold), sum(n_response) FROM counts GROUP BY system
),
pr AS (
  SELECT *, CASE WHEN n_response > 0 THEN tp / n_response ELSE 1.0 END AS precision,
            CASE WHEN n_gold > 0 THEN tp / n_gold ELSE 1.0 END AS recall
  FROM rows_
)
SELECT system, tag, CAST(tp AS BIGINT) AS tp, CAST(n_gold AS BIGINT) AS n_gold,
       CAST(n_response AS BIGINT) AS n_response, CAST(precision AS DOUBLE) AS precision,
       CAST(recall AS DOUBLE) AS recall,
       CAST(CASE WHEN n_gold + n_response = 0 THEN 1.0
                 WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                 ELSE 0.0 END AS DOUBLE) AS f1
FROM pr
