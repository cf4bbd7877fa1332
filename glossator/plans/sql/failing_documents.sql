-- Why gold documents fail to load: unknown mention types, dangling span ids, dangling members.
SELECT DISTINCT doc_id, 'unknown_type' AS reason, mention_id AS item_id
FROM doc_mentions
WHERE type NOT IN ('Person', 'Organization', 'Org', 'LocOrg', 'Location', 'Project')
UNION
SELECT DISTINCT m.doc_id, 'dangling_span', m.mention_id
FROM (SELECT doc_id, mention_id, unnest(span_ids) AS span_id FROM doc_mentions) m
LEFT JOIN doc_spans s ON s.doc_id = m.doc_id AND s.span_id = m.span_id
WHERE s.span_id IS NULL
UNION
SELECT DISTINCT e.doc_id, 'dangling_member', e.entity_id
FROM (SELECT doc_id, entity_id, unnest(member_ids) AS ref_id FROM doc_entities) e
WHERE NOT EXISTS (SELECT 1 FROM doc_mentions m WHERE m.doc_id = e.doc_id AND m.mention_id = e.ref_id)
  AND NOT EXISTS (SELECT 1 FROM doc_spans s WHERE s.doc_id = e.doc_id AND s.span_id = e.ref_id)
