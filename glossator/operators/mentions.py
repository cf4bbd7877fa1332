"""Gold mentions as token sets, their nesting, and their alignment with answers.

A mention is a typed set of spans; a span is a run of tokens.  For scoring, a
mention becomes the distinct tokens of its spans, each weighted 1 when the span
names the thing (a surname for a person, an ``org_name`` for an organisation) and
0 otherwise.  Track-1 answers are character intervals; an answer becomes the gold
tokens it wholly contains, less punctuation glued to a neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw mention type names and the tags they map to.
MENTION_TYPES = {
    "Person": "per",
    "Organization": "org",
    "Org": "org",
    "LocOrg": "locorg",
    "Location": "loc",
    "Project": "project",
}
# Mention tags that are scored, in the order the matcher visits them.
SCORED_TAGS = ("per", "loc", "org", "locorg")
# Tags each tag may nest inside (child -> allowed parents).
PARENT_TAGS = {
    "per": ("loc", "org", "locorg"),
    "loc": ("loc", "org", "locorg"),
    "org": ("org", "locorg"),
    "locorg": ("org", "locorg"),
    "project": ("org", "locorg"),
}
# Span tags whose tokens weigh 1 for a mention of the given tag; all others weigh 0.
NAME_SPAN_TAGS = {
    "per": ("none", "name", "surname", "patronymic", "nickname"),
    "org": ("none", "org_name", "loc_name"),
    "loc": ("none", "org_name", "loc_name"),
    "locorg": ("none", "org_name", "loc_name"),
}
# Quote tokens that an extent widens over.
QUOTE_TOKENS = ('"', "«", "»")
# Characters of a document's text that mentions are looked up in together.
SLICE = 4096


def mention_tag(type_col) -> F.Column:
    """Map a raw type name to its tag; null for an unknown type."""
    expr = None
    for raw, tag in MENTION_TYPES.items():
        cond = F.col(type_col) == raw if isinstance(type_col, str) else type_col == raw
        expr = F.when(cond, F.lit(tag)) if expr is None else expr.when(cond, F.lit(tag))
    return expr


def fold_tag(tag: F.Column, fold: bool) -> F.Column:
    return F.when(tag == "locorg", F.lit("loc")).otherwise(tag) if fold else tag


def span_weight(mention_tag_col: F.Column, span_tag_col: F.Column) -> F.Column:
    cond = None
    for mtag, stags in NAME_SPAN_TAGS.items():
        c = (mention_tag_col == mtag) & span_tag_col.isin(*stags)
        cond = c if cond is None else cond | c
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def parent_pairs(spark: SparkSession) -> DataFrame:
    """The fixed table of allowed (child_tag, parent_tag) pairs; 13 rows."""
    rows = [(c, p) for c, ps in PARENT_TAGS.items() for p in ps]
    return spark.createDataFrame(rows, "child_tag string, parent_tag string")


def select_mentions(mentions: DataFrame, fold: bool) -> DataFrame:
    """Scored gold mentions with their tag; ``locorg`` becomes ``loc`` when folding."""
    tagged = mentions.withColumn("tag", mention_tag("type"))
    return tagged.filter(F.col("tag").isin(*SCORED_TAGS)).select(
        F.lit(fold).alias("fold"), "mention_id", "doc_id", fold_tag(F.col("tag"), fold).alias("tag")
    )


def mention_spans(mentions: DataFrame, spans: DataFrame) -> DataFrame:
    """Mention-to-span links that resolve inside the mention's document."""
    keep = [c for c in mentions.columns if c != "span_ids"]
    links = mentions.select(*keep, F.posexplode("span_ids").alias("span_ord", "span_id"))
    sp = spans.select("span_id", "doc_id", F.col("tag").alias("span_tag"), "start", "length", "token_ids")
    return links.join(sp, ["span_id", "doc_id"])


def mention_tokens(mentions: DataFrame, spans: DataFrame, tokens_flagged: DataFrame,
                   tags=SCORED_TAGS, fold: bool = False) -> DataFrame:
    """Distinct tokens of each mention with their highest weight.

    Output: ``mention_id, doc_id, tag, token_id, pos, start, length, token, is_punct, weight``.
    """
    m = mentions.withColumn("tag", mention_tag("type")).filter(F.col("tag").isin(*tags))
    ms = mention_spans(m.select("mention_id", "doc_id", "tag", "span_ids"), spans)
    toks = ms.select(
        "mention_id", "doc_id", "tag", F.explode("token_ids").alias("token_id"),
        span_weight(F.col("tag"), F.col("span_tag")).alias("w"),
    )
    best = toks.groupBy("mention_id", "doc_id", "tag", "token_id").agg(F.max("w").alias("weight"))
    tf = tokens_flagged.select("token_id", "doc_id", "pos", "start", "length", "token", "is_punct")
    return best.join(tf, ["token_id", "doc_id"]).select(
        "mention_id", "doc_id", fold_tag(F.col("tag"), fold).alias("tag"), "token_id", "pos",
        "start", "length", "token", "is_punct", "weight",
    )


def nest_by_tokens(mtoks: DataFrame, spark: SparkSession) -> DataFrame:
    """Parents (proper token superset) and twins (equal token set) of each mention.

    ``mtoks`` must include project mentions, which may only be children.  Pairs come
    from a self-join on shared tokens, limited to allowed tag pairs, so only
    mentions that overlap are ever compared.
    """
    sizes = mtoks.groupBy("mention_id").agg(F.count("*").alias("n"))
    child = mtoks.select("doc_id", "token_id", F.col("mention_id").alias("child_id"),
                         F.col("tag").alias("child_tag"))
    other = mtoks.filter(F.col("tag") != "project").select(
        "doc_id", "token_id", F.col("mention_id").alias("other_id"), F.col("tag").alias("parent_tag"))
    allowed = F.broadcast(parent_pairs(spark))
    shared = (
        child.join(allowed, "child_tag")
        .join(other, ["doc_id", "token_id", "parent_tag"])
        .filter(F.col("child_id") != F.col("other_id"))
        .groupBy("child_id", "other_id").agg(F.count("*").alias("shared"))
    )
    cs = sizes.select(F.col("mention_id").alias("child_id"), F.col("n").alias("n_child"))
    os_ = sizes.select(F.col("mention_id").alias("other_id"), F.col("n").alias("n_other"))
    j = shared.join(cs, "child_id").join(os_, "other_id").filter(F.col("shared") == F.col("n_child"))
    return j.select(
        "child_id", "other_id",
        F.when(F.col("n_other") > F.col("n_child"), F.lit("parent")).otherwise(F.lit("twin")).alias("relation"),
    )


def mention_gaps(mtoks: DataFrame, tokens_flagged: DataFrame) -> DataFrame:
    """Runs of outside tokens strictly between a mention's first and last token.

    A gap starts after each own token whose successor position is not its own; the
    next own token closes it.  No document-wide sort is needed.
    """
    own = mtoks.select("mention_id", "pos")
    nxt = own.select("mention_id", (F.col("pos") - 1).alias("pos"), F.lit(True).alias("has_next"))
    starts = own.join(nxt, ["mention_id", "pos"], "left").filter(F.col("has_next").isNull())
    bounds = own.groupBy("mention_id").agg(F.max("pos").alias("last_pos"))
    gap_starts = starts.join(bounds, "mention_id").filter(F.col("pos") < F.col("last_pos")).select(
        "mention_id", (F.col("pos") + 1).alias("gap_start")
    )
    # the gap ends just before the smallest own position greater than gap_start
    ends = gap_starts.join(own, "mention_id").filter(F.col("pos") > F.col("gap_start")).groupBy(
        "mention_id", "gap_start").agg((F.min("pos") - 1).alias("gap_end"))
    return ends.select(
        "mention_id", F.col("gap_start").cast("int"), F.col("gap_end").cast("int"),
        (F.col("gap_end") - F.col("gap_start") + 1).cast("int").alias("n_tokens"),
    )


def mention_extents(mtoks: DataFrame, tokens_flagged: DataFrame, docs: DataFrame | None = None,
                    widen_quotes: bool = True, compat: bool = True) -> DataFrame:
    """Character extent of each mention, widened over neighbouring quote tokens.

    From the first and last token by position, the extent grows left while the
    previous token is a quote and right while the next one is.  Runs of quotes are
    found with equi-joins on position, so the widening needs no per-document window.
    ``surface`` is the document text over the extent; in ``compat`` mode it drops the
    final character, which the shared-task scores depend on.
    """
    ext = mtoks.groupBy("mention_id", "doc_id").agg(
        F.min(F.struct("pos", "start")).alias("first"),
        F.max(F.struct("pos", (F.col("start") + F.col("length")).alias("end"))).alias("last"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "token"))),
                                 lambda s: s["token"]), " ").alias("token_text"),
    ).select("mention_id", "doc_id", "token_text", F.col("first.pos").alias("first_pos"), "first.start",
             F.col("last.pos").alias("last_pos"), "last.end")
    if widen_quotes:
        ext = widen_over_quotes(ext, tokens_flagged)
    out = ext.select("mention_id", "doc_id", "start", (F.col("end") - F.col("start")).alias("length"), "token_text")
    if docs is None:
        return out.withColumn("surface", F.lit(None).cast("string"))
    return with_surface(out, docs, compat).select(
        "mention_id", "doc_id", F.col("start").cast("int"), F.col("length").cast("int"), "token_text", "surface")


def text_slices(docs: DataFrame) -> DataFrame:
    """Document texts, as offsets see them, in slices of ``SLICE`` characters: ``doc_id, slice, part``."""
    from glossator.functions.text import clean_document_text

    parts = F.regexp_extract_all(clean_document_text(F.col("text")), F.lit(f"(?s).{{1,{SLICE}}}"), F.lit(0))
    return docs.select("doc_id", F.posexplode(parts).alias("slice", "part"))


def with_surface(extents: DataFrame, docs: DataFrame, compat: bool) -> DataFrame:
    """Add ``surface``, the document text over each extent, or null if the document has no text.

    An extent meets only the slices of text that it covers: with the whole text beside each mention,
    the work would grow with the square of a document's length.
    """
    begin = F.col("start")
    end = begin + F.col("length") - (1 if compat else 0)
    covered = F.sequence(F.floor(begin / SLICE), F.floor(F.greatest(end - 1, begin) / SLICE)).cast("array<int>")
    offset = F.col("slice") * SLICE
    first, last = F.greatest(begin - offset, F.lit(0)), F.least(end - offset, F.lit(SLICE))
    pieces = extents.withColumn("slice", F.explode(covered)).join(text_slices(docs), ["doc_id", "slice"], "left").groupBy(
        *extents.columns).agg(F.array_sort(F.collect_list(F.struct(
            "slice", F.substring("part", first + 1, last - first).alias("text")))).alias("pieces"))
    has_text = docs.filter(F.col("text").isNotNull()).select("doc_id", F.lit(True).alias("has_text"))
    return pieces.join(has_text, "doc_id", "left").select(
        *extents.columns, F.when(F.col("has_text"), F.array_join("pieces.text", "")).alias("surface"))


def quote_runs(tokens_pos: DataFrame) -> DataFrame:
    """Each quote token with the start and end of its run of quotes.

    Gaps and islands: consecutive quotes share ``pos - rank``, where ``rank`` numbers
    the quotes of a document.
    """
    from glossator.operators.sequence import rank_within

    q = tokens_pos.filter(F.col("token").isin(*QUOTE_TOKENS)).select(
        "doc_id", "pos", "start", (F.col("start") + F.col("length")).alias("end"))
    q = rank_within(q, ["doc_id"], ["pos"], out="qrank").withColumn("run", F.col("pos") - F.col("qrank"))
    runs = q.groupBy("doc_id", "run").agg(F.min_by("start", "pos").alias("run_start"), F.max_by("end", "pos").alias("run_end"))
    return q.join(runs, ["doc_id", "run"]).select("doc_id", "pos", "run_start", "run_end")


def widen_over_quotes(ends: DataFrame, tokens_pos: DataFrame) -> DataFrame:
    """Move ``start`` / ``end`` over the runs of quote tokens next to ``first_pos`` / ``last_pos``."""
    runs = quote_runs(tokens_pos)
    left = runs.select("doc_id", (F.col("pos") + 1).alias("first_pos"), "run_start")
    right = runs.select("doc_id", (F.col("pos") - 1).alias("last_pos"), "run_end")
    return (
        ends.join(left, ["doc_id", "first_pos"], "left")
        .join(right, ["doc_id", "last_pos"], "left")
        .withColumn("start", F.coalesce("run_start", "start"))
        .withColumn("end", F.coalesce("run_end", "end"))
        .drop("run_start", "run_end")
    )


def interval_tokens(intervals: DataFrame, tokens_flagged: DataFrame, bucket: int = 64) -> DataFrame:
    """Gold tokens wholly inside each distinct interval ``(doc_id, start, length)``, less ignorable punctuation.

    A range join: tokens are keyed by ``(doc_id, start div bucket)``; each interval,
    clamped to its document's extent, is exploded into the buckets it covers and
    joined on that key, then containment is checked.
    """
    tf = tokens_flagged.filter(~F.col("ignorable")).select(
        "doc_id", "token_id", F.col("start").alias("t_start"), (F.col("start") + F.col("length")).alias("t_end"),
        F.floor(F.col("start") / bucket).alias("bkt"))
    doc_end = tokens_flagged.groupBy("doc_id").agg(F.max(F.col("start") + F.col("length")).alias("doc_end"))
    cover = (
        intervals.select("doc_id", "start", "length").distinct().join(doc_end, "doc_id")
        .withColumn("end", F.least(F.col("start") + F.col("length"), F.col("doc_end")))
        .filter(F.col("end") > F.col("start"))
        .withColumn("bkt", F.explode(F.sequence(F.floor(F.col("start") / bucket), F.floor((F.col("end") - 1) / bucket))))
    )
    return cover.join(tf, ["doc_id", "bkt"]).filter(
        (F.col("t_start") >= F.col("start")) & (F.col("t_end") <= F.col("end"))).select("doc_id", "start", "length", "token_id")


def align_intervals(responses: DataFrame, docs: DataFrame, tokens_flagged: DataFrame) -> DataFrame:
    """Gold tokens wholly inside each answer interval, less ignorable punctuation.

    Intervals that several systems share are looked up once.  An interval that holds no
    token keeps one row with a null ``token_id``.
    """
    r = responses.join(docs.select("doc_id", "doc_name"), "doc_name", "left")
    return r.join(interval_tokens(r, tokens_flagged), ["doc_id", "start", "length"], "left").select(
        "system", "doc_name", "ord", "doc_id", "tag", "token_id")


def score_mention_pairs(gold_toks: DataFrame, responses: DataFrame, inside: DataFrame) -> DataFrame:
    """Token-overlap scores of same-document, same-tag gold/answer pairs sharing a token.

    ``priority`` is the plain Jaccard index of the token sets.  ``quality`` weighs
    shared tokens by their name weight, missed gold tokens by weight unless they
    are punctuation, and extra answer tokens by count; it falls back to
    ``priority`` when that denominator is 0.  ``quality_strict`` also charges missed
    punctuation (the nested-credit policy).

    ``inside`` holds the tokens of the answers' intervals, from ``interval_tokens``.  An
    interval that several systems share is scored once.
    """
    g = gold_toks.select("mention_id", "doc_id", "tag", "token_id", "weight", "is_punct")
    gsize = g.groupBy("mention_id").agg(
        F.count("*").alias("n_g"),
        F.sum(F.when(~F.col("is_punct"), F.col("weight")).otherwise(0)).alias("wnp_g"),
        F.sum("weight").alias("wall_g"),
    )
    interval = ["doc_id", "start", "length"]
    rsize = inside.groupBy(*interval).agg(F.count("token_id").alias("n_r"))
    shared = (
        inside.join(g, ["doc_id", "token_id"])
        .groupBy(*interval, "tag", "mention_id")
        .agg(
            F.count("*").alias("n_s"),
            F.sum("weight").alias("tp"),
            F.sum(F.when(~F.col("is_punct"), F.col("weight")).otherwise(0)).alias("wnp_s"),
            F.sum("weight").alias("wall_s"),
        )
    )
    j = shared.join(gsize, "mention_id").join(rsize, interval)
    prio = F.col("n_s") / (F.col("n_g") + F.col("n_r") - F.col("n_s"))
    fn = F.col("wnp_g") - F.col("wnp_s")
    fn_all = F.col("wall_g") - F.col("wall_s")
    fp = F.col("n_r") - F.col("n_s")
    den = F.col("tp") + fn + fp
    den_all = F.col("tp") + fn_all + fp
    scored = j.select(
        *interval, "tag", "mention_id",
        prio.cast("double").alias("priority"),
        F.when(den > 0, F.col("tp") / den).otherwise(prio).cast("double").alias("quality"),
        F.when(den_all > 0, F.col("tp") / den_all).otherwise(prio).cast("double").alias("quality_strict"),
    )
    return responses.join(scored, [*interval, "tag"]).select(
        "system", "mention_id", "doc_name", "doc_id", F.col("ord").cast("int"), "priority", "quality", "quality_strict")
