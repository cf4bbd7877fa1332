-- The first 12000 training samples of each language by (row_no, sample_id), repeats kept.
SELECT language, CAST(rank AS INTEGER) AS rank, sample_id, text FROM (
  SELECT language, sample_id, text,
         row_number() OVER (PARTITION BY language ORDER BY row_no, sample_id) AS rank
  FROM lang_samples WHERE source = 'train' AND language IS NOT NULL
) WHERE rank <= 12000
