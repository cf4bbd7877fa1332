-- Raw fact profile: documents without facts, type/role counts, auxiliary values, type counts.
WITH a AS (SELECT type, unnest(args) AS arg FROM doc_facts)
SELECT 'docs_without_facts' AS kind, doc_name AS item, CAST(1 AS BIGINT) AS value
FROM corpus_docs WHERE doc_id NOT IN (SELECT doc_id FROM doc_facts)
UNION ALL
SELECT 'type_role', type || '/' || arg.role, count(*) FROM a GROUP BY type || '/' || arg.role
UNION ALL
SELECT 'auxiliary', arg.role || '=' || lower(trim(arg.value)), count(*) FROM a
WHERE arg.role IN ('Модальность', 'Сложность', 'Фаза') GROUP BY arg.role || '=' || lower(trim(arg.value))
UNION ALL
SELECT 'type', type, count(*) FROM doc_facts GROUP BY type
