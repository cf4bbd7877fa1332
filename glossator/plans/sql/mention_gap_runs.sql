-- Runs of outside tokens strictly inside each scored gold mention's first and last token.
WITH m AS (
  SELECT mention_id, doc_id,
         CASE type WHEN 'Person' THEN 'per' WHEN 'Organization' THEN 'org' WHEN 'Org' THEN 'org'
                   WHEN 'LocOrg' THEN 'locorg' WHEN 'Location' THEN 'loc' END AS tag,
         unnest(span_ids) AS span_id
  FROM doc_mentions
), mt AS (
  SELECT m.mention_id, m.doc_id, m.tag, unnest(s.token_ids) AS token_id, s.tag AS span_tag
  FROM m JOIN doc_spans s ON s.doc_id = m.doc_id AND s.span_id = m.span_id
  WHERE m.tag IS NOT NULL
), w AS (
  SELECT mention_id, doc_id, tag, token_id,
         max(CASE WHEN span_tag = 'none'
                    OR (tag = 'per' AND span_tag IN ('name', 'surname', 'patronymic', 'nickname'))
                    OR (tag <> 'per' AND span_tag IN ('org_name', 'loc_name')) THEN 1 ELSE 0 END) AS weight
  FROM mt GROUP BY mention_id, doc_id, tag, token_id
), p AS (
  SELECT token_id, doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY start, token_id) - 1 AS pos
  FROM doc_tokens
),
own AS (
  SELECT w.mention_id, p.pos FROM w JOIN p ON p.token_id = w.token_id AND p.doc_id = w.doc_id
),
nxt AS (
  SELECT mention_id, pos, lead(pos) OVER (PARTITION BY mention_id ORDER BY pos) AS next_pos FROM own
)
SELECT mention_id, CAST(pos + 1 AS INTEGER) AS gap_start, CAST(next_pos - 1 AS INTEGER) AS gap_end,
       CAST(next_pos - pos - 1 AS INTEGER) AS n_tokens
FROM nxt WHERE next_pos - pos > 1
