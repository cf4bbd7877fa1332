"""Track 2: entities with attributes, and the entity-level profiles.

Each gold entity becomes slots of accepted values (quoted and descriptor variants
added); an answer entity is a typed list of ``name: value`` lines.  A pair of
same-type entities scores by attribute Jaccard, where a gold slot is hit by any
answer line with the same base name and a fuzzy-equal value.  Pairs are matched
one-to-one per document as on track 1; nested, adjective-only and
descriptor-only entities are excused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.functions.metrics import with_labels, with_prf
from glossator.functions.text import strip_trailing_digits
from glossator.operators import entities as E
from glossator.operators.components import connected_components
from glossator.operators.matching import match_one_to_one
from glossator.operators.quarantine import drop_failed
from glossator.session import materialize
from glossator.sources.submissions import answered_files, entity_responses, response_blocks
from glossator.tables import Corpus, failed_document_ids, flagged_tokens

ENTITY_TAGS = ("per", "loc", "org")
RESPONSE_TAGS = ("per", "loc", "org", "locorg")
OVERALL = "overall"


class EntityTrack:
    """Shared intermediate tables of track-2 scoring for one corpus folder."""

    def __init__(self, spark: SparkSession, data_dir: str, skip_failed: bool = True):
        self.spark = spark
        self.corpus = Corpus(spark, data_dir)
        self.skip_failed = skip_failed
        self._outcomes: dict[str, tuple[DataFrame, DataFrame]] = {}

    @cached_property
    def failed(self) -> DataFrame:
        c = self.corpus
        if not self.skip_failed:
            return c.docs.select("doc_id").limit(0)
        return failed_document_ids(self.spark, self.corpus.root)

    @cached_property
    def entities(self) -> DataFrame:
        return drop_failed(self.corpus.entities, self.failed)

    @cached_property
    def resolved(self) -> DataFrame:
        c = self.corpus
        return materialize(E.resolve_entities(self.entities, c.mentions, c.spans), "resolved")

    @cached_property
    def slots(self) -> DataFrame:
        return materialize(E.merge_attributes(self.entities), "slots")

    @cached_property
    def nesting(self) -> DataFrame:
        return E.nest_by_interval(self.corpus.mentions, self.corpus.spans, self.spark)

    @cached_property
    def status(self) -> DataFrame:
        c = self.corpus
        return E.flag_ignored_entities(self.entities, c.mentions, c.spans, self.nesting)

    @cached_property
    def tokens(self) -> DataFrame:
        return flagged_tokens(self.spark, self.corpus.root)

    @cached_property
    def quoted(self) -> DataFrame:
        c = self.corpus
        return E.quoted_name_variants(self.slots, self.resolved, self.entities, c.mentions, c.spans, self.tokens)

    @cached_property
    def variants(self) -> DataFrame:
        """(entity_id, doc_id, raw_name, slot_name, variant) for every scored slot."""
        q = self.quoted.join(self.slots.filter(F.col("slot_name") == "name").select(
            "entity_id", "raw_name", "slot_name"), "entity_id").select(
            "entity_id", "doc_id", "raw_name", "slot_name", F.col("quoted").alias("value"))
        return materialize(E.descriptor_variants(self.slots, q), "variants")

    @cached_property
    def gold(self) -> DataFrame:
        """Scorable gold entities with their tag and excused flag."""
        r = self.resolved.filter(F.col("tag").isin(*ENTITY_TAGS)).select("entity_id", "doc_id", "tag")
        return r.join(self.status.filter(F.col("status") != "dropped").select("entity_id", "status"), "entity_id")

    @cached_property
    def docs(self) -> DataFrame:
        return drop_failed(self.corpus.docs.select("doc_id", "doc_name"), self.failed)

    @cached_property
    def answered(self) -> DataFrame:
        """Current track-2 files on gold documents that have an entity layer."""
        files = answered_files(self.corpus.answer_lines, 2)
        with_layer = self.corpus.entities.select("doc_id").distinct()
        return files.join(self.docs, "doc_name").join(with_layer, "doc_id")

    @cached_property
    def responses(self) -> DataFrame:
        rows, _ = entity_responses(self.corpus.answer_lines)
        rows = rows.filter(F.col("tag").isin(*RESPONSE_TAGS))
        return materialize(rows.join(self.answered, ["system", "doc_name"]), "entity_responses")

    @cached_property
    def response_entities(self) -> DataFrame:
        """All answer entities, with or without attributes: an empty one still counts against precision."""
        blocks = response_blocks(self.corpus.answer_lines, 2).filter(F.col("tag").isin(*RESPONSE_TAGS))
        return blocks.join(self.answered, ["system", "doc_name"]).select("system", "doc_id", "ord", "tag")

    def fuzzy_matches(self) -> DataFrame:
        g = self.variants.join(self.gold.select("entity_id", "tag"), "entity_id").select(
            "entity_id", "doc_id", "tag", "raw_name", F.col("slot_name").alias("name"), "variant")
        r = self.responses.select("system", "doc_name", "doc_id", "ent_ord", "tag", "attr_ord",
                                  strip_trailing_digits(F.col("name")).alias("name"), "value")
        return E.fuzzy_pairs(g, r, ["doc_id", "tag", "name"], "variant", "value")

    @cached_property
    def hits(self) -> DataFrame:
        """Matched slots and attributes per (system, gold entity, answer entity), alike in both modes."""
        return materialize(self.fuzzy_matches().groupBy("system", "doc_id", "doc_name", "entity_id", "ent_ord").agg(
            F.countDistinct("raw_name").alias("tp"), F.countDistinct("attr_ord").alias("hit_attrs")), "entity_hits")

    def pair_scores(self, mode: str) -> DataFrame:
        """tp/fn/fp and quality per (system, gold entity, answer entity) with tp > 0."""
        n_slots = self.slots.filter(~F.col("is_descriptor")).groupBy("entity_id").agg(F.count("*").alias("n_slots"))
        n_attrs = self.responses.groupBy("system", "doc_id", "ent_ord").agg(F.count("*").alias("n_attrs"))
        j = self.hits.join(n_slots, "entity_id").join(n_attrs, ["system", "doc_id", "ent_ord"])
        fp = F.lit(0) if mode == "simple" else (F.col("n_attrs") - F.col("hit_attrs"))
        j = j.select("system", "doc_id", "doc_name", "entity_id", "ent_ord", F.col("tp").cast("int"),
                     (F.col("n_slots") - F.col("tp")).cast("int").alias("fn"), fp.cast("int").alias("fp"))
        den = F.col("tp") + F.col("fn") + F.col("fp")
        return j.withColumn("quality", F.when(den > 0, F.col("tp") / den).otherwise(0.0)).withColumn(
            "mode", F.lit(mode))

    def outcomes(self, mode: str) -> tuple[DataFrame, DataFrame]:
        """Per system: gold entities with their matched answer and quality, and unmatched answers; matched once per mode."""
        if mode not in self._outcomes:
            self._outcomes[mode] = self._matched(mode)
        return self._outcomes[mode]

    def _matched(self, mode: str) -> tuple[DataFrame, DataFrame]:
        pairs = materialize(self.pair_scores(mode), "entity_pairs")
        gold = self.answered.select("system", "doc_id").join(self.gold, "doc_id").select(
            "system", "doc_id", F.col("entity_id").alias("mention_id"), "tag",
            (F.col("status") == "excused").alias("static_ignored"), F.lit(None).cast("bigint").alias("twin_id"))
        resp = materialize(self.response_entities, "entity_answers")
        edges = pairs.select("system", "doc_id", F.col("entity_id").alias("mention_id"),
                             F.col("ent_ord").alias("ord"), F.col("quality").alias("priority"), "quality")
        matches = materialize(match_one_to_one(gold, resp, edges), "entity_matches")
        g = gold.join(matches.select("system", "mention_id", "ord"), ["system", "mention_id"], "left").join(
            edges.select("system", "mention_id", "ord", "quality"), ["system", "mention_id", "ord"], "left")
        unmatched = resp.join(matches.select("system", "doc_id", "ord"), ["system", "doc_id", "ord"], "left_anti")
        return g, unmatched

    def counters(self, mode: str) -> DataFrame:
        g, unmatched = self.outcomes(mode)
        sk = ["system", "doc_id"]
        gt = g.groupBy(*sk, "tag").agg(
            F.sum(F.when(F.col("ord").isNotNull() & ~F.col("static_ignored"), F.col("quality")).otherwise(0.0))
            .alias("tp"),
            F.count_if(F.col("ord").isNotNull() & ~F.col("static_ignored")).alias("n_rel"),
            F.count_if(F.col("ord").isNull() & ~F.col("static_ignored")).alias("n_unm_gold"))
        r = unmatched.groupBy(*sk, "tag").agg(F.count("*").alias("n_unm_resp"))
        per_tag = gt.join(r, sk + ["tag"], "full_outer").select(
            *sk, "tag", F.coalesce("tp", F.lit(0.0)).alias("tp"),
            (F.coalesce("n_rel", F.lit(0)) + F.coalesce("n_unm_gold", F.lit(0))).alias("n_gold"),
            (F.coalesce("n_rel", F.lit(0)) + F.coalesce("n_unm_resp", F.lit(0))).alias("n_response"))
        overall = per_tag.groupBy(*sk).agg(F.sum("tp").alias("tp"), F.sum("n_gold").alias("n_gold"),
                                           F.sum("n_response").alias("n_response")).withColumn("tag", F.lit(OVERALL))
        return per_tag.unionByName(overall)

    def corpus_metrics(self, counters: DataFrame) -> DataFrame:
        grid = with_labels(self.answered.select("system").distinct(), "tag", ENTITY_TAGS + (OVERALL,))
        sums = counters.groupBy("system", "tag").agg(
            F.sum("tp").alias("tp"), F.sum("n_gold").alias("n_gold"), F.sum("n_response").alias("n_response"))
        out = grid.join(sums, ["system", "tag"], "left").select(
            "system", "tag", F.coalesce("tp", F.lit(0.0)).alias("tp"),
            F.coalesce("n_gold", F.lit(0)).cast("bigint").alias("n_gold"),
            F.coalesce("n_response", F.lit(0)).cast("bigint").alias("n_response"))
        return with_prf(out, "tp", "tp", "n_gold", "n_response")


def resolve_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each gold entity resolved to mentions or spans, with the inferred type."""
    t = EntityTrack(spark, data_dir, skip_failed=False)
    return t.resolved.select("entity_id", "doc_id", "n_mentions", "n_spans", "n_broken", "tag", "ok")


def merge_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute slots of each gold entity."""
    return E.merge_attributes(Corpus(spark, data_dir).entities).select(
        "entity_id", "raw_name", "slot_name", "is_descriptor", "values")


def nest_by_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parents of each gold mention by character extent."""
    c = Corpus(spark, data_dir)
    return E.nest_by_interval(c.mentions, c.spans, spark)


def flag_ignored_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each gold entity is dropped, excused or scored."""
    t = EntityTrack(spark, data_dir, skip_failed=False)
    return t.status.select("entity_id", "status")


def quoted_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted forms of non-person names that appear between quotes in the text."""
    t = EntityTrack(spark, data_dir, skip_failed=False)
    return t.quoted.select("entity_id", "value", "quoted")


def descriptor_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot values widened with the entity's descriptors before and after them."""
    t = EntityTrack(spark, data_dir, skip_failed=False)
    return E.descriptor_variants(t.slots).select("entity_id", "raw_name", "variant")


def person_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted name forms of each gold person."""
    t = EntityTrack(spark, data_dir, skip_failed=False)
    return E.person_name_variants(t.slots, t.resolved).select("entity_id", "variant")


def fuzzy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold slot values and answer values of one document, type and name within the edit limit."""
    t = EntityTrack(spark, data_dir, skip_failed=False)
    g = t.slots.join(t.resolved.filter(F.col("tag").isNotNull()).select("entity_id", "tag"), "entity_id").select(
        "entity_id", "doc_id", "tag", "raw_name", F.col("slot_name").alias("name"),
        F.explode("values").alias("gvalue"))
    rows, _ = entity_responses(t.corpus.answer_lines)
    r = rows.join(t.corpus.docs.select("doc_id", "doc_name"), "doc_name").select(
        "system", "doc_name", "doc_id", "ent_ord", "tag", "attr_ord",
        strip_trailing_digits(F.col("name")).alias("name"), "value")
    p = E.fuzzy_pairs(g, r, ["doc_id", "tag", "name"], "gvalue", "value")
    return p.groupBy("system", "entity_id", "raw_name", "doc_name", "ent_ord", "attr_ord").agg(
        F.min("distance").cast("int").alias("distance"))


def score_entity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute Jaccard of same-type gold/answer entity pairs, regular and simple modes."""
    t = EntityTrack(spark, data_dir, skip_failed=False)
    both = t.pair_scores("regular").unionByName(t.pair_scores("simple"))
    return both.select("mode", "system", "entity_id", "doc_name", "ent_ord", "tp", "fn", "fp", "quality")


def score_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-2 precision, recall and F1 per system and entity type, regular mode."""
    t = EntityTrack(spark, data_dir)
    return t.corpus_metrics(t.counters("regular"))


def score_entities_simple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-2 metrics where extra answer attributes are not penalised."""
    t = EntityTrack(spark, data_dir)
    return t.corpus_metrics(t.counters("simple"))


def profile_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without entities, broken links, type-set counts, attribute-name counts."""
    c = Corpus(spark, data_dir)
    r = E.resolve_entities(c.entities, c.mentions, c.spans)
    docs = c.docs.select("doc_id", "doc_name")
    no_ent = docs.join(c.entities.select("doc_id").distinct(), "doc_id", "left_anti").select(
        F.lit("docs_without_entities").alias("kind"), F.col("doc_name").alias("item"), F.lit(1).cast("bigint").alias("value"))
    broken = r.groupBy("doc_id").agg(F.sum("n_broken").alias("n")).filter(F.col("n") > 0).join(docs, "doc_id").select(
        F.lit("broken_links").alias("kind"), F.col("doc_name").alias("item"), F.col("n").cast("bigint").alias("value"))
    type_set = r.groupBy(F.array_join("types", "+").alias("item")).agg(F.count("*").alias("value")).select(
        F.lit("type_set").alias("kind"), "item", "value")
    attrs = c.entities.select(F.explode("attrs").alias("a")).groupBy(
        F.lower(F.col("a.name")).alias("item")).agg(F.count("*").alias("value")).select(
        F.lit("attribute").alias("kind"), "item", "value")
    return no_ent.unionByName(broken).unionByName(type_set).unionByName(attrs)


def top_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 person last names found in the most documents."""
    c = Corpus(spark, data_dir)
    r = E.resolve_entities(c.entities, c.mentions, c.spans).filter(F.col("tag") == "per").select("entity_id")
    a = E.attribute_rows(c.entities).filter(
        (strip_trailing_digits(F.col("raw_name")) == "lastname") & (F.col("value") != ""))
    g = a.join(r, "entity_id").groupBy(F.col("value").alias("name")).agg(
        F.countDistinct("doc_id").alias("n_docs"), F.countDistinct("entity_id").alias("n_entities"))
    top = g.orderBy(F.col("n_docs").desc(), F.col("name").asc()).limit(100)
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy(F.col("n_docs").desc(), F.col("name").asc()))
                      .cast("int").alias("rank"), "name", "n_docs", "n_entities")


def link_entities_across_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of gold entities joined by an identical normalised name or last name and type.

    Each shared ``(tag, value)`` key links its entities to the smallest of them, so a very
    common name costs one link per entity; the connected components of these links are the
    clusters, however long their chains.
    """
    c = Corpus(spark, data_dir)
    r = E.resolve_entities(c.entities, c.mentions, c.spans).filter(F.col("tag").isNotNull())
    a = E.attribute_rows(c.entities).filter(
        strip_trailing_digits(F.col("raw_name")).isin("name", "lastname") & (F.col("value") != ""))
    tagged = materialize(r.select("entity_id", "tag").distinct(), "entity_tags")
    keys = materialize(a.join(tagged, "entity_id").select("entity_id", "tag", "value").distinct(), "entity_keys")
    lowest = keys.groupBy("tag", "value").agg(F.min("entity_id").alias("low"))
    found = connected_components(keys.join(lowest, ["tag", "value"]), "entity_id", "low")
    labels = tagged.select("entity_id").distinct().join(found, F.col("entity_id") == F.col("node"), "left").select(
        "entity_id", F.coalesce("component", "entity_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("size"))
    return labels.join(sizes, "cluster_id").select("entity_id", "cluster_id", "size")
