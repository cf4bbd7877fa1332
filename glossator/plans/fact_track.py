"""Track 3: facts with role arguments, in easy or hard mode, and the fact profile.

Every gold argument is expanded into the strings it accepts; answer arguments are
fuzzy-matched against them by role.  Same-type gold and answer facts that agree on
a role other than ``position`` are candidates; each (system, document, type) group
is then assigned many-to-one for the best F1.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.functions.metrics import with_labels, with_prf
from glossator.functions.text import safe_normalize
from glossator.operators import entities as E
from glossator.operators import facts as FA
from glossator.operators import mentions as M
from glossator.operators.entities import fuzzy_pairs
from glossator.operators.fact_matching import SOLVER_OUTPUT, solve_fact_groups
from glossator.operators.quarantine import drop_failed
from glossator.session import materialize, ship_package
from glossator.sources.submissions import answered_files, fact_responses, response_blocks
from glossator.tables import Corpus, failed_document_ids, flagged_tokens

OVERALL = "overall"


class FactTrack:
    """Shared intermediate tables of track-3 scoring for one corpus folder and mode."""

    def __init__(self, spark: SparkSession, data_dir: str, mode: str = "easy", skip_failed: bool = True,
                 part_of: bool = False):
        self.spark = spark
        self.corpus = Corpus(spark, data_dir)
        self.mode = mode
        self.skip_failed = skip_failed
        self.part_of = part_of

    def in_mode(self, mode: str) -> FactTrack:
        """The same corpus scored in another mode, reusing the tables that both modes share."""
        other = FactTrack(self.spark, self.corpus.root, mode, self.skip_failed, self.part_of)
        for table in ("failed", "args", "accepted", "docs", "answered", "responses", "response_facts"):
            other.__dict__[table] = getattr(self, table)
        return other

    @cached_property
    def failed(self) -> DataFrame:
        c = self.corpus
        if not self.skip_failed:
            return c.docs.select("doc_id").limit(0)
        return failed_document_ids(self.spark, self.corpus.root)

    @cached_property
    def args(self) -> DataFrame:
        return materialize(FA.fact_arguments(drop_failed(self.corpus.facts, self.failed)), "fact_args")

    @cached_property
    def tokens(self) -> DataFrame:
        return flagged_tokens(self.spark, self.corpus.root)

    @cached_property
    def slots(self) -> DataFrame:
        return E.merge_attributes(self.corpus.entities)

    @cached_property
    def resolved(self) -> DataFrame:
        c = self.corpus
        return E.resolve_entities(c.entities, c.mentions, c.spans)

    @cached_property
    def entity_aliases(self) -> DataFrame:
        """(entity_id, alias): member mention token and surface texts, and name forms."""
        c = self.corpus
        mtoks = M.mention_tokens(c.mentions, c.spans, self.tokens, tags=M.SCORED_TAGS + ("project",))
        ext = M.mention_extents(mtoks, self.tokens, c.docs)
        mem = c.entities.select("entity_id", F.explode("member_ids").alias("mention_id"))
        texts = mem.join(ext.select("mention_id", "token_text", "surface"), "mention_id")
        from_mentions = texts.select("entity_id", safe_normalize(F.col("token_text")).alias("alias")).unionByName(
            texts.filter(F.col("surface").isNotNull()).select("entity_id", safe_normalize(F.col("surface")).alias("alias")))
        persons = E.person_name_variants(self.slots, self.resolved).select("entity_id", F.col("variant").alias("alias"))
        names = self.slots.join(self.resolved.filter(F.col("tag") != "per").select("entity_id"), "entity_id")
        quoted = E.quoted_name_variants(self.slots, self.resolved, c.entities, c.mentions, c.spans, self.tokens).join(
            names.filter(F.col("slot_name") == "name").select("entity_id", "raw_name", "slot_name"), "entity_id").select(
            "entity_id", "doc_id", "raw_name", "slot_name", F.col("quoted").alias("value"))
        others = E.descriptor_variants(names, quoted).filter(F.col("slot_name") == "name").select(
            "entity_id", F.col("variant").alias("alias"))
        return from_mentions.unionByName(persons).unionByName(others).filter(F.col("alias") != "").distinct()

    @cached_property
    def accepted(self) -> DataFrame:
        """(fact_id, doc_id, tag, arg_ord, role, accepted) for every gold argument."""
        a = self.args
        own = a.filter(F.col("value") != "").select("fact_id", "doc_id", "tag", "arg_ord", "role",
                                                   F.col("value").alias("accepted"))
        ent = a.filter(F.col("kind") == "entity").join(
            self.entity_aliases.withColumnRenamed("entity_id", "ref_id"), "ref_id").select(
            "fact_id", "doc_id", "tag", "arg_ord", "role", F.col("alias").alias("accepted"))
        jobs = FA.expand_job_titles(a, self.corpus.job_titles).join(
            a.select("fact_id", "doc_id", "tag", "arg_ord", "role").distinct(), ["fact_id", "arg_ord"]).select(
            "fact_id", "doc_id", "tag", "arg_ord", "role", "accepted")
        out = own.unionByName(ent).unionByName(jobs)
        if self.part_of:
            po = FA.expand_part_of(a, self.slots).join(
                a.filter(F.col("role") == "where").select("fact_id", "doc_id", "tag", "arg_ord", "role").distinct(),
                "fact_id").select("fact_id", "doc_id", "tag", "arg_ord", "role", F.col("name").alias("accepted"))
            out = out.unionByName(po)
        return materialize(out.distinct(), "accepted")

    def scored_roles(self, role: F.Column) -> F.Column:
        aux = [FA.MODALITY, FA.DIFFICULTY] + ([] if self.mode == "hard" else [FA.PHASE])
        return ~role.isin(*aux)

    @cached_property
    def gold_facts(self) -> DataFrame:
        """(fact_id, doc_id, tag, ignored) of the facts this mode scores."""
        sel = FA.select_facts(drop_failed(self.corpus.facts, self.failed)).filter(F.col("mode") == self.mode)
        return sel.select("fact_id", "doc_id", "tag", (F.col("status") == "ignored").alias("ignored"))

    @cached_property
    def gold_args(self) -> DataFrame:
        return self.args.filter(self.scored_roles(F.col("role"))).select(
            "fact_id", "arg_ord", "role").distinct().withColumn("weight", FA.arg_weight(F.col("role")))

    @cached_property
    def docs(self) -> DataFrame:
        return drop_failed(self.corpus.docs.select("doc_id", "doc_name"), self.failed)

    @cached_property
    def answered(self) -> DataFrame:
        files = answered_files(self.corpus.answer_lines, 3)
        with_layer = self.corpus.facts.select("doc_id").distinct()
        return files.join(self.docs, "doc_name").join(with_layer, "doc_id")

    @cached_property
    def responses(self) -> DataFrame:
        # an answer's phase stays in easy mode too, where no gold argument can match it
        rows, _ = fact_responses(self.corpus.answer_lines)
        rows = rows.withColumn("role", FA.role_name(F.col("role"))).filter(
            F.col("tag").isin(*FA.SCORED_FACT_TYPES) & ~F.col("role").isin(FA.MODALITY, FA.DIFFICULTY))
        return materialize(rows.join(self.answered, ["system", "doc_name"]), "fact_responses")

    @cached_property
    def response_facts(self) -> DataFrame:
        """All answer facts, with or without arguments: an empty one still counts against precision."""
        rows = response_blocks(self.corpus.answer_lines, 3).filter(F.col("tag").isin(*FA.SCORED_FACT_TYPES))
        return rows.join(self.answered, ["system", "doc_name"]).select(
            "system", "doc_id", "doc_name", "tag", F.col("ord").alias("fact_ord"))

    @cached_property
    def arg_links(self) -> DataFrame:
        """Each answer argument's first matching gold argument, per gold fact."""
        g = self.accepted.join(self.gold_facts.select("fact_id"), "fact_id").join(
            self.gold_args.select("fact_id", "arg_ord"), ["fact_id", "arg_ord"])
        r = self.responses.select("system", "doc_id", "tag", "fact_ord", F.col("arg_ord").alias("r_arg"), "role", "value")
        p = fuzzy_pairs(g, r, ["doc_id", "tag", "role"], "accepted", "value")
        return materialize(p.groupBy("system", "doc_id", "tag", "fact_id", "fact_ord", "r_arg").agg(
            F.min("arg_ord").alias("g_arg"), F.first("role").alias("role")), "arg_links")

    @cached_property
    def candidates(self) -> DataFrame:
        return self.arg_links.filter(F.col("role") != "position").select(
            "system", "doc_id", "tag", "fact_id", "fact_ord").distinct()

    @cached_property
    def solver_input(self) -> DataFrame:
        """Gold arguments, answer arguments, argument links and candidates of every group with a candidate."""
        groups = self.candidates.select("system", "doc_id", "tag").distinct()
        gsys = self.answered.select("system", "doc_id").join(self.gold_facts, "doc_id").join(groups, ["system", "doc_id", "tag"])
        g_rows = gsys.join(self.gold_args, "fact_id", "left").select(
            "system", "doc_id", "tag", F.lit("g").alias("kind"), "fact_id", F.lit(None).cast("int").alias("fact_ord"),
            F.col("arg_ord").alias("g_arg"), F.lit(None).cast("int").alias("r_arg"), "weight", "ignored")
        rf = self.response_facts.join(groups, ["system", "doc_id", "tag"])
        ra = self.responses.select("system", "doc_id", "tag", "fact_ord", F.col("arg_ord").alias("r_arg"),
                                   FA.arg_weight(F.col("role")).alias("weight"))
        r_rows = rf.join(ra, ["system", "doc_id", "tag", "fact_ord"], "left").select(
            "system", "doc_id", "tag", F.lit("r").alias("kind"), F.lit(None).cast("bigint").alias("fact_id"),
            "fact_ord", F.lit(None).cast("int").alias("g_arg"), "r_arg", "weight", F.lit(False).alias("ignored"))
        l_rows = self.arg_links.join(groups, ["system", "doc_id", "tag"]).select(
            "system", "doc_id", "tag", F.lit("l").alias("kind"), "fact_id", "fact_ord", "g_arg", "r_arg",
            F.lit(None).cast("double").alias("weight"), F.lit(False).alias("ignored"))
        c_rows = self.candidates.select(
            "system", "doc_id", "tag", F.lit("c").alias("kind"), "fact_id", "fact_ord",
            F.lit(None).cast("int").alias("g_arg"), F.lit(None).cast("int").alias("r_arg"),
            F.lit(None).cast("double").alias("weight"), F.lit(False).alias("ignored"))
        return g_rows.unionByName(r_rows).unionByName(l_rows).unionByName(c_rows)

    @cached_property
    def solved(self) -> DataFrame:
        ship_package(self.spark)
        # the search is CPU-bound Python on a small input: spread the groups over every core with an
        # explicit partition count, which adaptive execution keeps; many, as a few groups take long
        group = ["system", "doc_id", "tag"]
        rows = self.solver_input.repartition(8 * self.spark.sparkContext.defaultParallelism, *group)
        return materialize(rows.sortWithinPartitions(*group).mapInPandas(solve_fact_groups, SOLVER_OUTPUT), "fact_solution")

    def counters(self) -> DataFrame:
        """(system, doc_id, tag, tp_gold, tp_response, n_gold, n_response) for every answered group."""
        sk = ["system", "doc_id", "tag"]
        solved = self.solved.filter(F.col("row_type") == "totals").select(
            *sk, "tp_gold", "tp_response", "n_gold", "n_response")
        gsys = self.answered.select("system", "doc_id").join(self.gold_facts, "doc_id")
        ng = gsys.filter(~F.col("ignored")).groupBy(*sk).agg(F.count("*").alias("n_gold"))
        nr = self.response_facts.groupBy(*sk).agg(F.count("*").alias("n_response"))
        plain = ng.join(nr, sk, "full_outer").join(solved.select(*sk), sk, "left_anti").select(
            *sk, F.lit(0.0).alias("tp_gold"), F.lit(0.0).alias("tp_response"),
            F.coalesce("n_gold", F.lit(0)).alias("n_gold"), F.coalesce("n_response", F.lit(0)).alias("n_response"))
        return solved.unionByName(plain)

    def corpus_metrics(self) -> DataFrame:
        """Metrics per system and type, and over all types."""
        c = self.counters()
        sums = [*(F.sum(x).alias(x) for x in ("tp_gold", "tp_response", "n_gold", "n_response"))]
        per = c.groupBy("system", "tag").agg(*sums)
        grid = with_labels(self.answered.select("system").distinct(), "tag", FA.SCORED_FACT_TYPES)
        per = grid.join(per, ["system", "tag"], "left").fillna(0, ["tp_gold", "tp_response", "n_gold", "n_response"])
        overall = per.groupBy("system").agg(*sums).withColumn("tag", F.lit(OVERALL))
        out = per.unionByName(overall).select(
            "system", "tag", F.col("tp_gold").cast("double"), F.col("tp_response").cast("double"),
            F.col("n_gold").cast("bigint"), F.col("n_response").cast("bigint"))
        return with_prf(out)


def select_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored-type gold facts with modality/difficulty flags, per easy and hard mode."""
    return FA.select_facts(Corpus(spark, data_dir).facts).select(
        "mode", "fact_id", "tag", "non_actual", "hard", "status", "has_phase")


def expand_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position span values with their job-title dictionary forms."""
    c = Corpus(spark, data_dir)
    return FA.expand_job_titles(FA.fact_arguments(c.facts), c.job_titles)


def expand_part_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names an occupation's place may also use, through isPartOf facts."""
    c = Corpus(spark, data_dir)
    return FA.expand_part_of(FA.fact_arguments(c.facts), E.merge_attributes(c.entities))


def resolve_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted strings of every gold fact argument."""
    t = FactTrack(spark, data_dir, skip_failed=False)
    return t.accepted.select("fact_id", "arg_ord", "role", "accepted")


def entity_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All strings a fact argument may use to name each gold entity."""
    return FactTrack(spark, data_dir, skip_failed=False).entity_aliases


def fact_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-type gold and answer facts agreeing on a role other than position."""
    t = FactTrack(spark, data_dir)
    return t.candidates.join(t.docs, "doc_id").select("system", "doc_name", "tag", "fact_id", "fact_ord")


def align_fact_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arguments that gold facts and similar answer facts share, and those that only one side has.

    One row per argument of an answer fact with the first gold argument that it matches, or
    null, and one per gold argument that no argument of the answer fact matches.
    """
    t = FactTrack(spark, data_dir)
    pair = ["system", "doc_id", "tag", "fact_id", "fact_ord"]
    answered = t.candidates.join(t.responses.select("system", "doc_id", "tag", "fact_ord", F.col("arg_ord").alias("r_arg"), "role"),
                                 ["system", "doc_id", "tag", "fact_ord"]).join(t.arg_links.drop("role"), [*pair, "r_arg"], "left")
    answered = materialize(answered.select(*pair, "g_arg", "r_arg", "role"), "fact_arguments")
    missed = t.candidates.join(t.gold_args.select("fact_id", F.col("arg_ord").alias("g_arg"), "role"), "fact_id").join(
        answered.filter("g_arg is not null"), [*pair, "g_arg"], "left_anti").withColumn("r_arg", F.lit(None).cast("int"))
    return answered.unionByName(missed.select(answered.columns)).select(
        "system", "fact_id", "fact_ord", F.col("g_arg").alias("gold_arg_ord"), F.col("r_arg").alias("response_arg_ord"), "role")


def match_many_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer fact's gold fact (or none) in the best-F1 assignment, easy mode."""
    t = FactTrack(spark, data_dir)
    a = t.solved.filter(F.col("row_type") == "assign")
    return a.join(t.docs, "doc_id").select("system", "doc_name", "tag", "fact_ord", "fact_id")


def score_fact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Argument (A) and identification (I) quality of each gold fact's cluster, easy mode."""
    t = FactTrack(spark, data_dir)
    cl = t.solved.filter(F.col("row_type") == "cluster")
    return cl.join(t.docs, "doc_id").select("system", "doc_name", "tag", "fact_id", "n_responses",
                                            F.col("a").alias("arg_quality"), F.col("i").alias("ident_quality"),
                                            "quality")


def score_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-3 precision, recall and F1 per system and fact type, easy mode."""
    return FactTrack(spark, data_dir, mode="easy").corpus_metrics()


def score_facts_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-3 metrics in hard mode: non-actual gold removed, phase scored."""
    return FactTrack(spark, data_dir, mode="hard").corpus_metrics()


def profile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without facts, counts by type/role, by auxiliary value and by type."""
    c = Corpus(spark, data_dir)
    docs = c.docs.select("doc_id", "doc_name")
    no_facts = docs.join(c.facts.select("doc_id").distinct(), "doc_id", "left_anti").select(
        F.lit("docs_without_facts").alias("kind"), F.col("doc_name").alias("item"), F.lit(1).cast("bigint").alias("value"))
    args = c.facts.select("type", F.explode("args").alias("a"))
    type_role = args.groupBy(F.concat_ws("/", "type", F.col("a.role")).alias("item")).agg(
        F.count("*").alias("value")).select(F.lit("type_role").alias("kind"), "item", "value")
    aux = args.filter(F.col("a.role").isin("Модальность", "Сложность", "Фаза")).groupBy(
        F.concat_ws("=", F.col("a.role"), F.lower(F.trim(F.col("a.value")))).alias("item")).agg(
        F.count("*").alias("value")).select(F.lit("auxiliary").alias("kind"), "item", "value")
    types = c.facts.groupBy(F.col("type").alias("item")).agg(F.count("*").alias("value")).select(
        F.lit("type").alias("kind"), "item", "value")
    return no_facts.unionByName(type_role).unionByName(aux).unionByName(types)
