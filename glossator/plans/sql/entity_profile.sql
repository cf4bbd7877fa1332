-- Entity profile: documents without entities, broken member links per document,
-- entities per set of member mention types, and attribute rows per attribute name.
WITH members AS (
  SELECT e.entity_id, e.doc_id, e.ref_id, mm.mention_id IS NOT NULL AS is_mention, s.span_id IS NOT NULL AS is_span,
         CASE mm.type WHEN 'Person' THEN 'per' WHEN 'Organization' THEN 'org' WHEN 'Org' THEN 'org'
                      WHEN 'LocOrg' THEN 'locorg' WHEN 'Location' THEN 'loc' WHEN 'Project' THEN 'project' END AS mtag
  FROM (SELECT entity_id, doc_id, unnest(member_ids) AS ref_id FROM doc_entities) e
  LEFT JOIN doc_mentions mm ON mm.doc_id = e.doc_id AND mm.mention_id = e.ref_id
  LEFT JOIN doc_spans s ON s.doc_id = e.doc_id AND s.span_id = e.ref_id
), types AS (
  SELECT d.entity_id,
         coalesce(array_to_string(list_sort(list_distinct(list(m.mtag) FILTER (WHERE m.mtag IS NOT NULL))), '+'), '')
           AS item
  FROM doc_entities d LEFT JOIN members m USING (entity_id)
  GROUP BY d.entity_id
)
SELECT 'docs_without_entities' AS kind, doc_name AS item, CAST(1 AS BIGINT) AS value
FROM corpus_docs WHERE doc_id NOT IN (SELECT doc_id FROM doc_entities)
UNION ALL
SELECT 'broken_links', d.doc_name, count(*)
FROM members m JOIN corpus_docs d USING (doc_id)
WHERE NOT m.is_mention AND NOT m.is_span GROUP BY d.doc_name
UNION ALL
SELECT 'type_set', item, count(*) FROM types GROUP BY item
UNION ALL
SELECT 'attribute', lower(attr.name), count(*)
FROM (SELECT unnest(attrs) AS attr FROM doc_entities) GROUP BY lower(attr.name)
