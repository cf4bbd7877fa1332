"""How joins of corpus tables are planned."""

import contextlib
import io
import tempfile

from glossator.tables import Corpus


def test_tables_that_only_look_small_are_not_broadcast(spark):
    """A few megabytes of compressed files can hold rows that take ten times as much memory."""
    root = tempfile.mkdtemp(prefix="glossator-joins-")
    spark.range(1_000_000).write.parquet(f"{root}/doc_tokens.parquet")
    spark.range(1000).write.parquet(f"{root}/doc_spans.parquet")
    corpus = Corpus(spark, root)

    def plan(df):
        with contextlib.redirect_stdout(io.StringIO()) as text:
            df.explain()
        return text.getvalue()

    assert "BroadcastHashJoin" not in plan(corpus.tokens.join(corpus.tokens.alias("again"), "id"))
    assert "BroadcastHashJoin" in plan(corpus.tokens.join(corpus.spans, "id"))
