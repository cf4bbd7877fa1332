-- Each gold entity's members resolved to mentions or spans, and its inferred type.
WITH m AS (
  SELECT e.entity_id, e.doc_id, mm.mention_id IS NOT NULL AS is_mention, s.span_id IS NOT NULL AS is_span,
         CASE mm.type WHEN 'Person' THEN 'per' WHEN 'Organization' THEN 'org' WHEN 'Org' THEN 'org'
                      WHEN 'LocOrg' THEN 'locorg' WHEN 'Location' THEN 'loc' WHEN 'Project' THEN 'project' END AS mtag
  FROM (SELECT entity_id, doc_id, unnest(member_ids) AS ref_id FROM doc_entities) e
  LEFT JOIN doc_mentions mm ON mm.doc_id = e.doc_id AND mm.mention_id = e.ref_id
  LEFT JOIN doc_spans s ON s.doc_id = e.doc_id AND s.span_id = e.ref_id
), agg AS (
  SELECT entity_id, doc_id,
         count(*) FILTER (WHERE is_mention) AS n_mentions,
         count(*) FILTER (WHERE NOT is_mention AND is_span) AS n_spans,
         count(*) FILTER (WHERE NOT is_mention AND NOT is_span) AS n_broken,
         count(*) FILTER (WHERE is_mention AND mtag IS NULL) AS n_unknown,
         list_sort(list_distinct(list(mtag) FILTER (WHERE mtag IS NOT NULL))) AS types
  FROM m GROUP BY entity_id, doc_id
), typed AS (
  SELECT e.entity_id, e.doc_id, coalesce(n_mentions, 0) AS n_mentions, coalesce(n_spans, 0) AS n_spans,
         coalesce(n_broken, 0) AS n_broken,
         CASE WHEN n_unknown > 0 THEN NULL
              WHEN len(types) = 1 THEN CASE WHEN types[1] = 'locorg' THEN 'loc' ELSE types[1] END
              WHEN len(types) > 1 AND (list_contains(types, 'loc') OR list_contains(types, 'locorg')) THEN 'loc'
         END AS tag
  FROM doc_entities e LEFT JOIN agg USING (entity_id, doc_id)
)
SELECT entity_id, doc_id, CAST(n_mentions AS INTEGER) AS n_mentions, CAST(n_spans AS INTEGER) AS n_spans,
       CAST(n_broken AS INTEGER) AS n_broken, tag, tag IS NOT NULL AS ok
FROM typed
