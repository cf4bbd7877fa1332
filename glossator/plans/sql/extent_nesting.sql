-- Parents of each mention by character extent: strictly longer, or an equal-sized org over a person or place.
WITH m AS (
  SELECT mention_id, doc_id,
         CASE type WHEN 'Person' THEN 'per' WHEN 'Organization' THEN 'org' WHEN 'Org' THEN 'org'
                   WHEN 'LocOrg' THEN 'locorg' WHEN 'Location' THEN 'loc' WHEN 'Project' THEN 'project' END AS tag,
         unnest(span_ids) AS span_id
  FROM doc_mentions
), ext AS (
  SELECT m.mention_id, m.doc_id, m.tag, min(s.start) AS xs, max(s.start + s.length) AS xe
  FROM m JOIN doc_spans s ON s.doc_id = m.doc_id AND s.span_id = m.span_id
  WHERE m.tag IS NOT NULL
  GROUP BY m.mention_id, m.doc_id, m.tag
), allowed(child_tag, parent_tag) AS (
  VALUES ('per', 'loc'), ('per', 'org'), ('per', 'locorg'), ('loc', 'loc'), ('loc', 'org'), ('loc', 'locorg'),
         ('org', 'org'), ('org', 'locorg'), ('locorg', 'org'), ('locorg', 'locorg'),
         ('project', 'org'), ('project', 'locorg')
)
SELECT DISTINCT c.mention_id AS child_id, p.mention_id AS parent_id
FROM ext c JOIN allowed a ON a.child_tag = c.tag
JOIN ext p ON p.doc_id = c.doc_id AND p.tag = a.parent_tag AND p.mention_id <> c.mention_id
          AND p.xs <= c.xs AND c.xe <= p.xe
WHERE (p.xe - p.xs) > (c.xe - c.xs)
   OR (p.xs = c.xs AND p.xe = c.xe AND p.tag = 'org' AND c.tag IN ('per', 'loc'))
