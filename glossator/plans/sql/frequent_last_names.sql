-- The 100 person last names (fully normalised) found in the most documents, ties by name.
WITH members AS (
  SELECT e.entity_id, mm.mention_id IS NOT NULL AS is_mention,
         CASE mm.type WHEN 'Person' THEN 'per' WHEN 'Organization' THEN 'org' WHEN 'Org' THEN 'org'
                      WHEN 'LocOrg' THEN 'locorg' WHEN 'Location' THEN 'loc' WHEN 'Project' THEN 'project' END AS mtag
  FROM (SELECT entity_id, doc_id, unnest(member_ids) AS ref_id FROM doc_entities) e
  LEFT JOIN doc_mentions mm ON mm.doc_id = e.doc_id AND mm.mention_id = e.ref_id
), persons AS (
  SELECT entity_id FROM members GROUP BY entity_id
  HAVING count(*) FILTER (WHERE is_mention AND mtag IS NULL) = 0
     AND list_distinct(list(mtag) FILTER (WHERE mtag IS NOT NULL)) = ['per']
), names AS (
  SELECT entity_id, doc_id,
         replace(replace(replace(replace(replace(replace(
           translate(trim(lower(coalesce(attr.value, '')), ' ' || chr(9) || chr(13) || chr(10)),
                     '«»“”„’`ё‐−‒–—―', '"""""''''е------'),
           ' ,', ','), ' .', '.'), ' -', '-'), '- ', '-'), '( ', '('), ' )', ')') AS name,
         regexp_replace(lower(trim(attr.name)), '[0-9]+$', '') AS slot
  FROM (SELECT entity_id, doc_id, unnest(attrs) AS attr FROM doc_entities)
), counted AS (
  SELECT name, count(DISTINCT doc_id) AS n_docs, count(DISTINCT entity_id) AS n_entities
  FROM names WHERE slot = 'lastname' AND name <> '' AND entity_id IN (SELECT entity_id FROM persons)
  GROUP BY name
)
SELECT CAST(rank AS INTEGER) AS rank, name, n_docs, n_entities FROM (
  SELECT row_number() OVER (ORDER BY n_docs DESC, name COLLATE "binary" ASC) AS rank, name, n_docs, n_entities
  FROM counted
) WHERE rank <= 100
