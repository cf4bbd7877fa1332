"""glossator: a Spark library for scoring, profiling and modelling annotated text corpora.

Gold annotations (tokens, spans, mentions, entities, facts) and the answer files of
competing extraction systems live in DataFrames.  The library aligns system answers
with gold, matches them under the shared-task rules, reports precision, recall and F1,
and builds the text features and classifiers that go with such a corpus.

Sub-packages:

* ``functions`` - Column expressions (normalisation, edit limits, metrics, tokenising).
* ``sources``   - reading and writing the corpus file grammars and submission lines.
* ``operators`` - DataFrame-to-DataFrame steps (alignment, nesting, matching, features).
* ``plans``     - end-to-end jobs that take ``(spark, data_dir)`` and return a DataFrame.
* ``streaming`` - Structured Streaming jobs over arriving submission lines.
"""

__version__ = "0.1.0"
