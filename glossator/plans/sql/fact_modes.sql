-- Scored-type gold facts per mode with non-actual, hard and phase flags and the mode's status.
WITH args AS (
  SELECT fact_id, lower(trim(arg.role)) AS role, arg.value AS value
  FROM (SELECT fact_id, unnest(args) AS arg FROM doc_facts)
), alts AS (
  SELECT fact_id, role, translate(trim(lower(trim(alt))), 'ё', 'е') AS value
  FROM (SELECT fact_id, role, unnest(string_split(coalesce(value, ''), '|')) AS alt FROM args)
), flags AS (
  SELECT fact_id,
         bool_or(role = 'модальность' AND value IN ('возможность', 'будущее', 'отрицание')) AS non_actual,
         bool_or(role = 'сложность' AND value = 'повышенная') AS hard,
         bool_or(role = 'фаза') AS has_phase
  FROM alts GROUP BY fact_id
), f AS (
  SELECT d.fact_id, lower(trim(d.type)) AS tag, coalesce(non_actual, false) AS non_actual,
         coalesce(hard, false) AS hard, coalesce(has_phase, false) AS has_phase
  FROM doc_facts d LEFT JOIN flags USING (fact_id)
  WHERE lower(trim(d.type)) IN ('occupation', 'ownership', 'meeting', 'deal')
)
SELECT 'easy' AS mode, fact_id, tag, non_actual, hard, CASE WHEN hard THEN 'ignored' ELSE 'scored' END AS status,
       has_phase
FROM f
UNION ALL
SELECT 'hard', fact_id, tag, non_actual, hard, 'scored', has_phase FROM f WHERE NOT non_actual
