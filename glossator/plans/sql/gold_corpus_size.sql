-- Corpus size per split and overall: documents, texts, characters, tokens, mentions, entities, facts.
WITH d AS (SELECT doc_id, split, text FROM corpus_docs),
rows_ AS (
  SELECT split, 'docs' AS measure, count(*) AS value FROM d GROUP BY split
  UNION ALL SELECT split, 'docs_with_text', count(text) FROM d GROUP BY split
  UNION ALL SELECT split, 'chars',
         coalesce(sum(length(replace(regexp_replace(text, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)))), 0)
         FROM d GROUP BY split
  UNION ALL SELECT d.split, 'tokens', count(*) FROM doc_tokens t JOIN d USING (doc_id) GROUP BY d.split
  UNION ALL SELECT d.split, 'mentions:' || m.type, count(*) FROM doc_mentions m JOIN d USING (doc_id) GROUP BY d.split, m.type
  UNION ALL SELECT d.split, 'entities', count(*) FROM doc_entities e JOIN d USING (doc_id) GROUP BY d.split
  UNION ALL SELECT d.split, 'facts:' || f.type, count(*) FROM doc_facts f JOIN d USING (doc_id) GROUP BY d.split, f.type
)
SELECT split, measure, CAST(value AS BIGINT) AS value FROM rows_
UNION ALL
SELECT 'all', measure, CAST(sum(value) AS BIGINT) FROM rows_ GROUP BY measure
