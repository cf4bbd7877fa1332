-- Token position, neighbours and punctuation flags, ordered by start inside a document.
WITH t AS (
  SELECT token_id, doc_id, start, length, token,
         row_number() OVER (PARTITION BY doc_id ORDER BY start, token_id) - 1 AS pos,
         lag(token_id) OVER w AS prev_id, lead(token_id) OVER w AS next_id,
         lag(start + length) OVER w AS prev_end, lead(start) OVER w AS next_start
  FROM doc_tokens
  WINDOW w AS (PARTITION BY doc_id ORDER BY start, token_id)
)
SELECT token_id, doc_id, CAST(pos AS INTEGER) AS pos, prev_id, next_id,
       (length(token) = 1 AND lower(token) = upper(token)) AS is_punct,
       coalesce(start = prev_end, false) AS touches_prev,
       coalesce(start + length = next_start, false) AS touches_next,
       (length(token) = 1 AND lower(token) = upper(token))
         AND (coalesce(start = prev_end, false) OR coalesce(start + length = next_start, false)) AS ignorable
FROM t
