"""Token-level steps: document positions, neighbours, punctuation flags, normalised text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glossator.functions.text import full_normalize, safe_normalize

# Characters of a document whose tokens are put in order together.
STRETCH = 1 << 14


def positioned_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens with ``pos``, the 0-based rank by ``start`` inside the document, and both neighbours.

    ``before`` and ``after`` hold the ``id``, ``start`` and ``end`` of the neighbours.  Documents are
    cut into stretches of text, so that a long one spreads over many tasks and the tokens are
    shuffled only once; what a stretch has to know of the others is a row for each.
    """
    stretch = F.coalesce(F.floor(F.col("start") / STRETCH), F.lit(-(1 << 31)))
    base = tokens.select("token_id", "doc_id", "start", "length", "token", stretch.alias("stretch"))
    neighbour = F.struct(F.col("token_id").alias("id"), "start", (F.col("start") + F.col("length")).alias("end"))
    by_start = F.struct("start", "token_id")
    ends = base.groupBy("doc_id", "stretch").agg(
        F.count("*").alias("n"), F.min_by(neighbour, by_start).alias("first"), F.max_by(neighbour, by_start).alias("last"))
    inside = Window.partitionBy("doc_id", "stretch").orderBy("start", "token_id")
    across = Window.partitionBy("doc_id").orderBy("stretch")
    others = ends.select(
        "doc_id", "stretch", (F.sum("n").over(across) - F.col("n")).alias("n_before"),
        F.lag("last").over(across).alias("last_before"), F.lead("first").over(across).alias("first_after"))
    placed = base.select("*", F.row_number().over(inside).alias("rank"), F.lag(neighbour).over(inside).alias("before"),
                         F.lead(neighbour).over(inside).alias("after"))
    return placed.join(others, ["doc_id", "stretch"]).select(
        "token_id", "doc_id", "start", "length", "token", (F.col("n_before") + F.col("rank") - 1).cast("int").alias("pos"),
        F.coalesce("before", "last_before").alias("before"), F.coalesce("after", "first_after").alias("after"))


def is_punct(token) -> F.Column:
    """A one-character token without letter case (a lone digit counts)."""
    return (F.length(token) == 1) & (F.lower(token) == F.upper(token))


def flag_tokens(tokens_pos: DataFrame) -> DataFrame:
    """Neighbour ids and punctuation flags for every positioned token."""
    punct = is_punct(F.col("token"))
    touches_prev = F.coalesce(F.col("start") == F.col("before.end"), F.lit(False))
    touches_next = F.coalesce(F.col("start") + F.col("length") == F.col("after.start"), F.lit(False))
    return tokens_pos.select(
        "token_id", "doc_id", "pos", "start", "length", "token", F.col("before.id").alias("prev_id"), F.col("after.id").alias("next_id"),
        punct.alias("is_punct"),
        touches_prev.alias("touches_prev"),
        touches_next.alias("touches_next"),
        (punct & (touches_prev | touches_next)).alias("ignorable"),
    )


def normalize_text(tokens: DataFrame) -> DataFrame:
    """Safe and full normal forms of every token text."""
    return tokens.select(
        "token_id",
        safe_normalize(F.col("token")).alias("safe"),
        full_normalize(F.col("token")).alias("full"),
    )
