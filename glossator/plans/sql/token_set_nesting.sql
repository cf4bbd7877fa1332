-- Parents (proper token superset) and twins (equal token set) of each mention, for allowed tag pairs.
WITH m AS (
  SELECT mention_id, doc_id,
         CASE type WHEN 'Person' THEN 'per' WHEN 'Organization' THEN 'org' WHEN 'Org' THEN 'org'
                   WHEN 'LocOrg' THEN 'locorg' WHEN 'Location' THEN 'loc' WHEN 'Project' THEN 'project' END AS tag,
         unnest(span_ids) AS span_id
  FROM doc_mentions
), st AS (
  SELECT m.mention_id, m.doc_id, m.tag, unnest(s.token_ids) AS token_id
  FROM m JOIN doc_spans s ON s.doc_id = m.doc_id AND s.span_id = m.span_id
  WHERE m.tag IS NOT NULL
), mt AS (
  SELECT DISTINCT st.mention_id, st.doc_id, st.tag, st.token_id
  FROM st JOIN doc_tokens t ON t.token_id = st.token_id AND t.doc_id = st.doc_id
), sizes AS (
  SELECT mention_id, count(*) AS n FROM mt GROUP BY mention_id
), allowed(child_tag, parent_tag) AS (
  VALUES ('per', 'loc'), ('per', 'org'), ('per', 'locorg'), ('loc', 'loc'), ('loc', 'org'), ('loc', 'locorg'),
         ('org', 'org'), ('org', 'locorg'), ('locorg', 'org'), ('locorg', 'locorg'),
         ('project', 'org'), ('project', 'locorg')
), shared AS (
  SELECT c.mention_id AS child_id, o.mention_id AS other_id, count(*) AS n_shared
  FROM mt c JOIN allowed a ON a.child_tag = c.tag
  JOIN mt o ON o.doc_id = c.doc_id AND o.token_id = c.token_id AND o.tag = a.parent_tag
  WHERE c.mention_id <> o.mention_id
  GROUP BY c.mention_id, o.mention_id
)
SELECT child_id, other_id, CASE WHEN so.n > sc.n THEN 'parent' ELSE 'twin' END AS relation
FROM shared JOIN sizes sc ON sc.mention_id = child_id JOIN sizes so ON so.mention_id = other_id
WHERE n_shared = sc.n
