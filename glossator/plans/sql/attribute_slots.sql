-- Attribute slots of each gold entity: one row per raw name, sorted distinct normalised values.
-- Full normal form: lower-case, trim space/tab/CR/LF, fold quotes, dashes and ё, then tighten
-- spaces around punctuation one pass each.
WITH a AS (
  SELECT entity_id, lower(trim(attr.name)) AS raw_name, attr.value AS raw_value
  FROM (SELECT entity_id, unnest(attrs) AS attr FROM doc_entities)
), n AS (
  SELECT entity_id, raw_name,
         replace(replace(replace(replace(replace(replace(
           translate(trim(lower(coalesce(raw_value, '')), ' ' || chr(9) || chr(13) || chr(10)),
                     '«»“”„’`ё‐−‒–—―', '"""""''''е------'),
           ' ,', ','), ' .', '.'), ' -', '-'), '- ', '-'), '( ', '('), ' )', ')') AS value
  FROM a
)
SELECT entity_id, raw_name, regexp_replace(raw_name, '[0-9]+$', '') AS slot_name,
       (raw_name LIKE '%descr' OR raw_name LIKE '%descriptor') AS is_descriptor,
       list_sort(list_distinct(list(value))) AS values
FROM n
WHERE raw_name <> 'wikidata' AND value <> ''
GROUP BY entity_id, raw_name
