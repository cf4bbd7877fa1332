-- Position span values of gold facts with the dictionary forms of matching job titles.
WITH args AS (
  SELECT fact_id, arg_ord - 1 AS arg_ord, lower(trim(arg.role)) AS role, arg.value AS value
  FROM (SELECT fact_id, unnest(args) AS arg, generate_subscripts(args, 1) AS arg_ord FROM doc_facts)
), alts AS (
  SELECT fact_id, arg_ord, alt_ord - 1 AS alt_ord, trim(alt) AS part
  FROM (SELECT fact_id, arg_ord, role, unnest(string_split(coalesce(value, ''), '|')) AS alt,
               generate_subscripts(string_split(coalesce(value, ''), '|'), 1) AS alt_ord
        FROM args WHERE role IN ('position', 'job'))
), spans AS (
  SELECT fact_id, arg_ord, alt_ord,
         translate(trim(lower(CASE WHEN strpos(part, ' ') > 0 THEN substr(part, strpos(part, ' ') + 1) ELSE '' END)),
                   'ё', 'е') AS v
  FROM alts WHERE regexp_matches(part, '^span[0-9]+')
), dict AS (
  SELECT DISTINCT lower(trim(surface)) AS surface, lower(trim(lemma)) AS lemma FROM job_titles WHERE lemma IS NOT NULL
)
SELECT DISTINCT fact_id, CAST(arg_ord AS INTEGER) AS arg_ord, CAST(alt_ord AS INTEGER) AS alt_ord, v AS accepted
FROM spans
UNION
SELECT DISTINCT s.fact_id, CAST(s.arg_ord AS INTEGER), CAST(s.alt_ord AS INTEGER), d.lemma
FROM spans s JOIN dict d ON d.surface = s.v
