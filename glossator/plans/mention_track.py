"""Track 1: typed mentions.  Scores answer intervals against gold token sets.

The job reads the gold layers and the submitted lines of a corpus folder, keeps the
current version of each answer file, and for every system:

1. turns gold mentions into weighted token sets and answers into token sets;
2. scores same-type pairs that share a token;
3. matches gold and answers one-to-one (settled edges in Spark, contested ones
   searched per document);
4. applies the ignore rules (unnamed, nested, losing twin) per scope;
5. sums counters per document and type, then over the corpus.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.functions.metrics import with_labels, with_prf
from glossator.operators import mentions as M
from glossator.operators.matching import match_one_to_one as match_links
from glossator.operators.quarantine import drop_failed
from glossator.sources.submissions import answered_files, mention_responses
from glossator.session import materialize
from glossator.tables import Corpus, failed_document_ids, flagged_tokens

OVERALL = "overall"


def _twin_ignored(matched, t_matched, tag, t_tag, mid, tid) -> F.Column:
    return (
        F.when(F.col(tid).isNull(), F.lit(False))
        .when(F.col(matched) == t_matched,
              F.when(F.col(tag) == t_tag, F.col(mid).cast("string") > F.col(tid).cast("string"))
              .otherwise(F.col(tag) != "org"))
        .otherwise(~F.col(matched))
    )


class MentionTrack:
    """Shared intermediate tables of track-1 scoring for one corpus folder."""

    def __init__(self, spark: SparkSession, data_dir: str, fold: bool = False, skip_failed: bool = True,
                 answers: DataFrame | None = None, lines: DataFrame | None = None):
        """``answers`` replaces the submitted lines with ready track-1 records
        ``(system, doc_name, ord, tag, start, length)``, e.g. a model's output;
        ``lines`` replaces them with other lines."""
        self.spark = spark
        self.corpus = Corpus(spark, data_dir)
        self.fold = fold
        self.skip_failed = skip_failed
        self.answers = answers
        self.lines = self.corpus.answer_lines if lines is None and answers is None else lines

    def folded(self) -> MentionTrack:
        """The same answers scored with ``locorg`` counted as ``loc``, reusing the tables that folding doesn't change."""
        other = MentionTrack(self.spark, self.corpus.root, True, self.skip_failed, self.answers, self.lines)
        for table in ("failed", "docs", "tokens", "answered", "typed_tokens", "typed_responses", "inside"):
            other.__dict__[table] = getattr(self, table)
        return other

    # ---- gold side -------------------------------------------------------
    @cached_property
    def failed(self) -> DataFrame:
        c = self.corpus
        if not self.skip_failed:
            return c.docs.select("doc_id").limit(0)
        return failed_document_ids(self.spark, self.corpus.root)

    @cached_property
    def docs(self) -> DataFrame:
        return drop_failed(self.corpus.docs.select("doc_id", "doc_name", "split", "text"), self.failed)

    @cached_property
    def tokens(self) -> DataFrame:
        return flagged_tokens(self.spark, self.corpus.root)

    @cached_property
    def typed_tokens(self) -> DataFrame:
        """Token sets of scored and project mentions of documents that load cleanly, with unfolded tags."""
        mentions = drop_failed(self.corpus.mentions, self.failed)
        return materialize(M.mention_tokens(mentions, self.corpus.spans, self.tokens, tags=M.SCORED_TAGS + ("project",)))

    @cached_property
    def all_mention_tokens(self) -> DataFrame:
        return self.typed_tokens.withColumn("tag", M.fold_tag(F.col("tag"), self.fold))

    @cached_property
    def gold_tokens(self) -> DataFrame:
        return self.all_mention_tokens.filter(F.col("tag") != "project")

    @cached_property
    def nesting(self) -> DataFrame:
        return M.nest_by_tokens(self.all_mention_tokens, self.spark)

    @cached_property
    def gold(self) -> DataFrame:
        """Gold mentions with static ignore flags and a twin, if any."""
        g = self.gold_tokens.groupBy("mention_id", "doc_id", "tag").agg(
            (F.max("weight") == 0).alias("unnamed"))
        parents = self.nesting.filter(F.col("relation") == "parent").select(
            F.col("child_id").alias("mention_id")).distinct().withColumn("has_parent", F.lit(True))
        twins = self.nesting.filter(F.col("relation") == "twin").groupBy(
            F.col("child_id").alias("mention_id")).agg(F.min("other_id").alias("twin_id"))
        return materialize(
            g.join(parents, "mention_id", "left").join(twins, "mention_id", "left")
            .select("mention_id", "doc_id", "tag", "unnamed",
                    F.coalesce("has_parent", F.lit(False)).alias("has_parent"), "twin_id")
            .withColumn("static_ignored", F.col("unnamed") | F.col("has_parent"))
        )

    # ---- answer side -----------------------------------------------------
    @cached_property
    def answered(self) -> DataFrame:
        """(system, doc_id, doc_name) for every current track-1 file on a gold document."""
        if self.answers is not None:
            files = self.answers.select("system", "doc_name").distinct()
        else:
            files = answered_files(self.lines, 1)
        return files.join(self.docs.select("doc_id", "doc_name"), "doc_name")

    @cached_property
    def typed_responses(self) -> DataFrame:
        """Answers on gold documents with unfolded tags."""
        if self.answers is not None:
            recs = self.answers
        else:
            recs, _ = mention_responses(self.lines)
        return materialize(recs.join(self.docs.select("doc_id", "doc_name"), "doc_name"))

    @cached_property
    def responses(self) -> DataFrame:
        return self.typed_responses.withColumn("tag", M.fold_tag(F.col("tag"), self.fold))

    @cached_property
    def response_tokens(self) -> DataFrame:
        return M.align_intervals(
            self.responses.select("system", "doc_name", "ord", "tag", "start", "length"),
            self.docs, self.tokens)

    @cached_property
    def inside(self) -> DataFrame:
        """Tokens of the answers' intervals."""
        return materialize(M.interval_tokens(self.typed_responses, self.tokens), "interval_tokens")

    @cached_property
    def pairs(self) -> DataFrame:
        return materialize(M.score_mention_pairs(self.gold_tokens, self.responses, self.inside))

    @cached_property
    def gold_by_system(self) -> DataFrame:
        return self.gold.join(self.answered.select("system", "doc_id"), "doc_id")

    @cached_property
    def matches(self) -> DataFrame:
        return match_links(
            self.gold_by_system,
            self.responses.select("system", "doc_id", "ord", "tag"),
            self.pairs.select("system", "doc_id", "mention_id", "ord", "priority", "quality"),
        ).transform(materialize)

    # ---- outcomes ----------------------------------------------------------
    @cached_property
    def gold_outcomes(self) -> DataFrame:
        """Per system and gold mention: matched answer, qualities and ignore flags."""
        q = self.pairs.select("system", "mention_id", "ord", "quality", "quality_strict")
        m = self.matches.select("system", "mention_id", "ord")
        g = (
            self.gold_by_system.join(m, ["system", "mention_id"], "left")
            .join(q, ["system", "mention_id", "ord"], "left")
            .withColumn("matched", F.col("ord").isNotNull())
        )
        t = g.select("system", F.col("mention_id").alias("twin_id"),
                     F.col("matched").alias("t_matched"), F.col("tag").alias("t_tag"))
        g = g.join(t, ["system", "twin_id"], "left")
        ign_all = F.col("static_ignored") | _twin_ignored(
            "matched", F.coalesce(F.col("t_matched"), F.lit(False)), "tag", F.col("t_tag"),
            "mention_id", "twin_id")
        ign_tag = F.col("static_ignored") | _twin_ignored(
            "matched", F.coalesce(F.col("t_matched") & (F.col("t_tag") == F.col("tag")), F.lit(False)),
            "tag", F.col("t_tag"), "mention_id", "twin_id")
        return g.withColumn("ignored_overall", ign_all).withColumn("ignored_in_type", ign_tag)

    @cached_property
    def response_outcomes(self) -> DataFrame:
        m = self.matches.select("system", "doc_id", "ord", F.lit(True).alias("matched"))
        return self.responses.join(m, ["system", "doc_id", "ord"], "left").withColumn(
            "matched", F.coalesce("matched", F.lit(False)))

    def tags(self) -> tuple[str, ...]:
        return tuple(t for t in M.SCORED_TAGS if not (self.fold and t == "locorg"))

    def document_counters(self) -> DataFrame:
        """Counters per (system, doc_id, tag) with an ``overall`` row per document."""
        g = self.gold_outcomes
        sk = ["system", "doc_id"]

        def gold_counts(ign: str, by_tag: bool) -> DataFrame:
            keys = sk + (["tag"] if by_tag else [])
            return g.groupBy(*keys).agg(
                F.sum(F.when(F.col("matched") & ~F.col(ign), F.col("quality")).otherwise(0.0)).alias("tp"),
                F.count_if(F.col("matched") & ~F.col(ign)).alias("n_rel"),
                F.count_if(~F.col("matched") & ~F.col(ign)).alias("n_unm_gold"),
            )

        r = self.response_outcomes.filter(~F.col("matched"))
        r_tag = r.groupBy(*sk, "tag").agg(F.count("*").alias("n_unm_resp"))
        r_all = r.groupBy(*sk).agg(F.count("*").alias("n_unm_resp"))
        per_tag = gold_counts("ignored_in_type", True).join(r_tag, sk + ["tag"], "full_outer")
        overall = gold_counts("ignored_overall", False).join(r_all, sk, "full_outer").withColumn(
            "tag", F.lit(OVERALL))
        both = per_tag.unionByName(overall)
        return both.select(
            *sk, "tag",
            F.coalesce("tp", F.lit(0.0)).alias("tp"),
            (F.coalesce("n_rel", F.lit(0)) + F.coalesce("n_unm_gold", F.lit(0))).alias("n_gold"),
            (F.coalesce("n_rel", F.lit(0)) + F.coalesce("n_unm_resp", F.lit(0))).alias("n_response"),
        )

    def nested_document_counters(self) -> DataFrame:
        """Counters under the nested-credit policy, per (system, doc_id, tag) and overall.

        Every matched pair counts with strict quality; unmatched gold is excused only
        when it carries no name weight or a parent of its own type is matched.
        """
        g = materialize(self.gold_outcomes, "gold_outcomes")  # read three times below
        par = self.nesting.filter(F.col("relation") == "parent").select(
            F.col("child_id").alias("mention_id"), F.col("other_id").alias("parent_id"))
        ptag = self.gold.select(F.col("mention_id").alias("parent_id"), F.col("tag").alias("p_tag"))
        pm = g.filter("matched").select("system", F.col("mention_id").alias("parent_id"))
        matched_parent = (
            g.select("system", "mention_id", "tag").join(par, "mention_id").join(ptag, "parent_id")
            .filter(F.col("p_tag") == F.col("tag")).join(pm, ["system", "parent_id"])
            .select("system", "mention_id").distinct().withColumn("has_matched_parent", F.lit(True))
        )
        g = g.join(matched_parent, ["system", "mention_id"], "left").withColumn(
            "excused", F.col("unnamed") | F.coalesce("has_matched_parent", F.lit(False)))
        sk = ["system", "doc_id"]
        gt = g.groupBy(*sk, "tag").agg(
            F.sum(F.when(F.col("matched"), F.col("quality_strict")).otherwise(0.0)).alias("tp"),
            F.count_if("matched").alias("n_rel"),
            F.count_if(~F.col("matched") & ~F.col("excused")).alias("n_unm_gold"),
        )
        r = self.response_outcomes.filter(~F.col("matched")).groupBy(*sk, "tag").agg(
            F.count("*").alias("n_unm_resp"))
        per_tag = gt.join(r, sk + ["tag"], "full_outer").select(
            *sk, "tag",
            F.coalesce("tp", F.lit(0.0)).alias("tp"),
            (F.coalesce("n_rel", F.lit(0)) + F.coalesce("n_unm_gold", F.lit(0))).alias("n_gold"),
            (F.coalesce("n_rel", F.lit(0)) + F.coalesce("n_unm_resp", F.lit(0))).alias("n_response"),
        )
        overall = per_tag.groupBy(*sk).agg(
            F.sum("tp").alias("tp"), F.sum("n_gold").alias("n_gold"), F.sum("n_response").alias("n_response")
        ).withColumn("tag", F.lit(OVERALL))
        return per_tag.unionByName(overall)

    def corpus_metrics(self, counters: DataFrame) -> DataFrame:
        """Sum document counters per (system, tag); every tag and ``overall`` appear."""
        grid = with_labels(self.answered.select("system").distinct(), "tag", self.tags() + (OVERALL,))
        sums = counters.groupBy("system", "tag").agg(
            F.sum("tp").alias("tp"), F.sum("n_gold").alias("n_gold"), F.sum("n_response").alias("n_response"))
        out = grid.join(sums, ["system", "tag"], "left").select(
            "system", "tag",
            F.coalesce("tp", F.lit(0.0)).alias("tp"),
            F.coalesce("n_gold", F.lit(0)).cast("bigint").alias("n_gold"),
            F.coalesce("n_response", F.lit(0)).cast("bigint").alias("n_response"),
        )
        return with_prf(out, "tp", "tp", "n_gold", "n_response")


def score_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-1 precision, recall and F1 per system and mention type, and overall."""
    t = MentionTrack(spark, data_dir)
    return t.corpus_metrics(t.document_counters())


def score_mentions_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-1 metrics with ``locorg`` folded into ``loc`` on both sides."""
    t = MentionTrack(spark, data_dir, fold=True)
    return t.corpus_metrics(t.document_counters())


def score_mentions_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-1 metrics under the policy that credits matched nested mentions."""
    t = MentionTrack(spark, data_dir)
    return t.corpus_metrics(t.nested_document_counters())


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, document and type (and overall): track-1 counters with P, R, F1."""
    t = MentionTrack(spark, data_dir)
    c = t.document_counters().join(t.docs.select("doc_id", "doc_name"), "doc_id")
    out = c.select("system", "doc_name", "doc_id", "tag", "tp",
                   F.col("n_gold").cast("bigint"), F.col("n_response").cast("bigint"))
    return with_prf(out, "tp", "tp", "n_gold", "n_response")


ERROR_CATEGORIES = ("exact", "type", "boundary", "type_and_boundary", "spurious", "missed")


def mention_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system, track-1 answers and gold mentions sorted into error kinds.

    An answer is ``exact`` when some gold mention has its tag and token set,
    ``type`` when a gold mention has its token set under another tag,
    ``boundary`` when it overlaps a gold mention of its tag without equal sets,
    ``type_and_boundary`` when it overlaps only gold of other tags, and
    ``spurious`` when it covers no gold token.  Gold mentions that no answer of the
    system touches are ``missed``.  Overlaps come from an equi-join on
    ``(doc_id, token_id)``; nothing is compared pairwise beyond shared tokens.
    """
    t = MentionTrack(spark, data_dir)
    rt = t.response_tokens.filter(F.col("doc_id").isNotNull()).select(
        "system", "doc_id", "ord", F.col("tag").alias("r_tag"), "token_id")
    answers = rt.groupBy("system", "doc_id", "ord", "r_tag").agg(F.count("token_id").alias("n_r"))
    gt = t.gold_tokens.select("mention_id", "doc_id", F.col("tag").alias("g_tag"), "token_id")
    gsize = gt.groupBy("mention_id").agg(F.count("*").alias("n_g"))
    shared = (
        rt.filter(F.col("token_id").isNotNull()).join(gt, ["doc_id", "token_id"])
        .groupBy("system", "doc_id", "ord", "r_tag", "mention_id", "g_tag").agg(F.count("*").alias("n_s"))
        .join(gsize, "mention_id")
    )
    per_pair = shared.join(answers, ["system", "doc_id", "ord", "r_tag"]).select(
        "system", "doc_id", "ord", "mention_id",
        ((F.col("n_s") == F.col("n_r")) & (F.col("n_s") == F.col("n_g"))).alias("equal"),
        (F.col("g_tag") == F.col("r_tag")).alias("same_tag"))
    per_answer = per_pair.groupBy("system", "doc_id", "ord").agg(
        F.bool_or(F.col("equal") & F.col("same_tag")).alias("exact"),
        F.bool_or(F.col("equal") & ~F.col("same_tag")).alias("type"),
        F.bool_or("same_tag").alias("boundary"))
    kinds = answers.join(per_answer, ["system", "doc_id", "ord"], "left").select(
        "system",
        F.when(F.col("exact"), F.lit("exact")).when(F.col("type"), F.lit("type"))
        .when(F.col("boundary"), F.lit("boundary")).when(F.col("exact").isNotNull(), F.lit("type_and_boundary"))
        .otherwise(F.lit("spurious")).alias("category"))
    touched = per_pair.select("system", "mention_id").distinct()
    missed = t.gold_by_system.select("system", "mention_id").join(touched, ["system", "mention_id"], "left_anti").select(
        "system", F.lit("missed").alias("category"))
    counts = kinds.unionByName(missed).groupBy("system", "category").agg(F.count("*").alias("n"))
    grid = with_labels(t.answered.select("system").distinct(), "category", ERROR_CATEGORIES)
    return grid.join(counts, ["system", "category"], "left").select(
        "system", "category", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold/answer links chosen on track 1, with their scores and whether the search was exact."""
    t = MentionTrack(spark, data_dir)
    p = t.pairs.select("system", "doc_id", "mention_id", "ord", "priority", "quality")
    return t.matches.join(p, ["system", "doc_id", "mention_id", "ord"]).join(
        t.docs.select("doc_id", "doc_name"), "doc_id").select(
        "system", "doc_name", "mention_id", "ord", "priority", "quality")


def flag_ignored_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per system and gold mention: whether scoring excuses it, and why.

    ``reason`` is ``unnamed`` (no name token), ``nested`` (inside another mention),
    ``twin`` (the losing one of two mentions on the same tokens, decided after
    matching) or null for a scored mention.
    """
    g = MentionTrack(spark, data_dir).gold_outcomes
    reason = (
        F.when(F.col("unnamed"), F.lit("unnamed")).when(F.col("has_parent"), F.lit("nested"))
        .when(F.col("ignored_overall"), F.lit("twin"))
    )
    return g.select("system", "mention_id", "tag", "matched", F.col("ignored_overall").alias("ignored"),
                    reason.alias("reason"))
