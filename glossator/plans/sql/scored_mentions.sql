-- Scored gold mentions with their tag, unfolded and with locorg folded into loc.
WITH tagged AS (
  SELECT mention_id, doc_id,
         CASE type WHEN 'Person' THEN 'per' WHEN 'Organization' THEN 'org' WHEN 'Org' THEN 'org'
                   WHEN 'LocOrg' THEN 'locorg' WHEN 'Location' THEN 'loc' END AS tag
  FROM doc_mentions
)
SELECT false AS fold, mention_id, doc_id, tag FROM tagged WHERE tag IS NOT NULL
UNION ALL
SELECT true, mention_id, doc_id, CASE WHEN tag = 'locorg' THEN 'loc' ELSE tag END
FROM tagged WHERE tag IS NOT NULL
