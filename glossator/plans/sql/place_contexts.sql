-- Text of the tokens from three before to two after the last token of each place mention.
WITH m AS (
  SELECT mention_id, doc_id, unnest(span_ids) AS span_id FROM doc_mentions WHERE type IN ('Location', 'LocOrg')
), mt AS (
  SELECT DISTINCT m.mention_id, m.doc_id, unnest(s.token_ids) AS token_id
  FROM m JOIN doc_spans s ON s.doc_id = m.doc_id AND s.span_id = m.span_id
), p AS (
  SELECT token_id, doc_id, start, token,
         row_number() OVER (PARTITION BY doc_id ORDER BY start, token_id) - 1 AS pos
  FROM doc_tokens
), anchor AS (
  SELECT mt.mention_id, mt.doc_id, arg_max(p.token_id, p.start) AS anchor_id, arg_max(p.pos, p.start) AS apos
  FROM mt JOIN p ON p.token_id = mt.token_id AND p.doc_id = mt.doc_id
  GROUP BY mt.mention_id, mt.doc_id
)
SELECT a.mention_id, a.anchor_id, string_agg(p.token, ' ' ORDER BY p.pos) AS context,
       CAST(count(*) AS INTEGER) AS n_tokens
FROM anchor a JOIN p ON p.doc_id = a.doc_id AND p.pos BETWEEN a.apos - 3 AND a.apos + 2
GROUP BY a.mention_id, a.anchor_id
