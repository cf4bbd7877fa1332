"""Gold entities: member resolution, attribute slots, nesting by extent, name variants.

An entity groups coreferent mentions and carries attribute lines such as
``firstname``, ``lastname`` or ``name``.  Lines with the same raw name form one slot
of interchangeable values; numbered names (``firstname1``) are separate slots with
the same base name.  Descriptors are set aside and only widen the other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glossator.functions.fuzzy import MAX_EDITS, bounded_distance, edit_limit
from glossator.functions.text import full_normalize, strip_trailing_digits
from glossator.operators.mentions import mention_tag, parent_pairs

# Order in which person name parts are combined into accepted name forms.
PERSON_NAME_PATTERNS = ("lfp", "fpl", "fp", "fl", "lf", "n", "f", "p", "l", "fn")
PERSON_NAME_PARTS = {"f": "firstname", "l": "lastname", "p": "patronymic", "n": "nickname"}
DROPPED_ATTRIBUTES = ("wikidata",)


def resolve_entities(entities: DataFrame, mentions: DataFrame, spans: DataFrame) -> DataFrame:
    """Members resolved to mentions or spans, broken links counted, type inferred."""
    mem = entities.select("entity_id", "doc_id", F.explode("member_ids").alias("ref_id"))
    m = mentions.select("doc_id", F.col("mention_id").alias("ref_id"),
                        mention_tag("type").alias("mtag"), F.lit(True).alias("is_mention"))
    s = spans.select("doc_id", F.col("span_id").alias("ref_id"), F.lit(True).alias("is_span"))
    j = mem.join(m, ["doc_id", "ref_id"], "left").join(s, ["doc_id", "ref_id"], "left")
    agg = j.groupBy("entity_id", "doc_id").agg(
        F.count_if(F.col("is_mention").isNotNull()).cast("int").alias("n_mentions"),
        F.count_if(F.col("is_mention").isNull() & F.col("is_span").isNotNull()).cast("int").alias("n_spans"),
        F.count_if(F.col("is_mention").isNull() & F.col("is_span").isNull()).cast("int").alias("n_broken"),
        F.count_if(F.col("is_mention").isNotNull() & F.col("mtag").isNull()).alias("n_unknown"),
        F.array_sort(F.collect_set("mtag")).alias("types"),
    )
    tags = F.col("types")
    tag = (
        F.when(F.col("n_unknown") > 0, F.lit(None))
        .when(F.size(tags) == 1, F.when(tags[0] == "locorg", F.lit("loc")).otherwise(tags[0]))
        .when(F.size(tags) > 1,
              F.when(F.array_contains(tags, "loc") | F.array_contains(tags, "locorg"), F.lit("loc")))
    )
    out = entities.select("entity_id", "doc_id").join(agg, ["entity_id", "doc_id"], "left")
    return out.select(
        "entity_id", "doc_id",
        F.coalesce("n_mentions", F.lit(0)).alias("n_mentions"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("n_broken", F.lit(0)).alias("n_broken"),
        tag.cast("string").alias("tag"),
        tag.isNotNull().alias("ok"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"),
    )


def attribute_rows(entities: DataFrame) -> DataFrame:
    """One row per attribute line: lower-cased name, fully normalised value, file order."""
    return entities.select("entity_id", "doc_id", F.posexplode("attrs").alias("attr_ord", "a")).select(
        "entity_id", "doc_id", "attr_ord",
        F.lower(F.trim(F.col("a.name"))).alias("raw_name"),
        full_normalize(F.coalesce(F.col("a.value"), F.lit(""))).alias("value"),
    )


def merge_attributes(entities: DataFrame) -> DataFrame:
    """Slots of interchangeable values per (entity, raw name); wikidata dropped."""
    a = attribute_rows(entities).filter(~F.col("raw_name").isin(*DROPPED_ATTRIBUTES)).filter(
        F.col("value") != "")
    g = a.groupBy("entity_id", "doc_id", "raw_name").agg(
        F.array_sort(F.collect_set("value")).alias("values"), F.min("attr_ord").alias("first_ord"))
    return g.select(
        "entity_id", "doc_id", "raw_name",
        strip_trailing_digits(F.col("raw_name")).alias("slot_name"),
        (F.col("raw_name").endswith("descr") | F.col("raw_name").endswith("descriptor")).alias("is_descriptor"),
        "values", "first_ord",
    )


def mention_extents_by_span(mentions: DataFrame, spans: DataFrame) -> DataFrame:
    """Each known-type mention's extent: earliest span start to latest span end."""
    m = mentions.withColumn("tag", mention_tag("type")).filter(F.col("tag").isNotNull())
    links = m.select("mention_id", "doc_id", "tag", F.explode("span_ids").alias("span_id"))
    s = spans.select("span_id", "doc_id", "start", "length")
    return links.join(s, ["span_id", "doc_id"]).groupBy("mention_id", "doc_id", "tag").agg(
        F.min("start").alias("x_start"), F.max(F.col("start") + F.col("length")).alias("x_end"))


def nest_by_interval(mentions: DataFrame, spans: DataFrame, spark: SparkSession, bucket: int = 256) -> DataFrame:
    """Parents of each mention by character extent (strictly longer, or an equal-sized ``org``).

    A range self-join: a parent's extent is exploded into the fixed-size buckets it
    covers and joined to the bucket of the child's start, so only mentions near each
    other are compared.
    """
    ext = mention_extents_by_span(mentions, spans)
    child = ext.select("doc_id", F.col("mention_id").alias("child_id"), F.col("tag").alias("child_tag"),
                       F.col("x_start").alias("c_start"), F.col("x_end").alias("c_end"),
                       F.floor(F.col("x_start") / bucket).alias("bkt"))
    par = ext.select("doc_id", F.col("mention_id").alias("parent_id"), F.col("tag").alias("parent_tag"),
                     F.col("x_start").alias("p_start"), F.col("x_end").alias("p_end"),
                     F.explode(F.sequence(F.floor(F.col("x_start") / bucket),
                                          F.floor(F.greatest(F.col("x_end") - 1, F.col("x_start")) / bucket)))
                     .alias("bkt"))
    allowed = F.broadcast(parent_pairs(spark))
    j = child.join(allowed, "child_tag").join(par, ["doc_id", "bkt", "parent_tag"]).filter(
        (F.col("child_id") != F.col("parent_id"))
        & (F.col("p_start") <= F.col("c_start")) & (F.col("c_end") <= F.col("p_end")))
    longer = (F.col("p_end") - F.col("p_start")) > (F.col("c_end") - F.col("c_start"))
    equal_org = ((F.col("p_start") == F.col("c_start")) & (F.col("p_end") == F.col("c_end"))
                 & (F.col("parent_tag") == "org") & F.col("child_tag").isin("per", "loc"))
    return j.filter(longer | equal_org).select("child_id", "parent_id").distinct()


def flag_ignored_entities(entities: DataFrame, mentions: DataFrame, spans: DataFrame,
                          nesting: DataFrame) -> DataFrame:
    """``dropped`` (no attribute but wikidata and descriptors), ``excused``, or ``scored``.

    Excused are entities whose mentions all lie inside others, or each consist of
    adjectives of places only or of descriptors only.
    """
    attrs = attribute_rows(entities).filter(~F.col("raw_name").isin(*DROPPED_ATTRIBUTES) & ~F.col("raw_name").rlike("descr(iptor)?$")).groupBy(
        "entity_id").agg(F.count("*").alias("n_attrs"))
    mem = entities.select("entity_id", "doc_id", F.explode("member_ids").alias("mention_id"))
    m = mentions.select("mention_id", "doc_id", "span_ids")
    ms = mem.join(m, ["mention_id", "doc_id"])
    span_tags = ms.select("entity_id", "mention_id", "doc_id", F.explode("span_ids").alias("span_id")).join(
        spans.select("span_id", "doc_id", F.col("tag").alias("span_tag")), ["span_id", "doc_id"])
    per_mention = span_tags.groupBy("entity_id", "mention_id").agg(
        F.bool_and(F.col("span_tag") == "geo_adj").alias("geo_only"),
        F.bool_and(F.col("span_tag").endswith("_descr")).alias("descr_only"))
    nested = nesting.select(F.col("child_id").alias("mention_id")).distinct().withColumn("nested", F.lit(True))
    pm = ms.select("entity_id", "mention_id").join(per_mention, ["entity_id", "mention_id"], "left").join(
        nested, "mention_id", "left")
    per_entity = pm.groupBy("entity_id").agg(
        F.bool_and(F.coalesce("nested", F.lit(False))).alias("all_nested"),
        F.bool_and(F.coalesce(F.col("geo_only") | F.col("descr_only"), F.lit(False))).alias("all_unnamed"))
    e = entities.select("entity_id", "doc_id").join(attrs, "entity_id", "left").join(per_entity, "entity_id", "left")
    status = (
        F.when(F.coalesce("n_attrs", F.lit(0)) == 0, F.lit("dropped"))
        .when(F.coalesce(F.col("all_nested") | F.col("all_unnamed"), F.lit(False)),
              F.lit("excused"))
        .otherwise(F.lit("scored"))
    )
    return e.select("entity_id", "doc_id", status.alias("status"))


def quoted_name_variants(slots: DataFrame, resolved: DataFrame, entities: DataFrame, mentions: DataFrame,
                         spans: DataFrame, tokens_flagged: DataFrame) -> DataFrame:
    """``"v"`` for a non-person's name ``v`` when a member mention's span equal to it sits between quotes."""
    names = slots.filter(F.col("slot_name") == "name").select("entity_id", "doc_id", F.explode("values").alias("value"))
    ents = resolved.filter(F.col("tag").isNotNull() & (F.col("tag") != "per")).select("entity_id")
    mem = entities.select("entity_id", "doc_id", F.explode("member_ids").alias("mention_id"))
    links = mem.join(mentions.select("mention_id", "doc_id", "span_ids"), ["mention_id", "doc_id"]).select(
        "entity_id", "doc_id", F.explode("span_ids").alias("span_id"))
    sp = spans.select("span_id", "doc_id", "token_ids", "token_texts")
    ls = links.join(sp, ["span_id", "doc_id"]).select(
        "entity_id", "doc_id", full_normalize(F.array_join("token_texts", " ")).alias("value"),
        F.col("token_ids")[0].alias("first_tok"), F.element_at("token_ids", -1).alias("last_tok"))
    opening = tokens_flagged.filter(F.col("token").isin("«", '"')).select(F.col("next_id").alias("first_tok"))
    closing = tokens_flagged.filter(F.col("token").isin("»", '"')).select(F.col("prev_id").alias("last_tok"))
    quoted = ls.join(opening, "first_tok", "left_semi").join(closing, "last_tok", "left_semi").select("entity_id", "value").distinct()
    return names.join(ents, "entity_id").join(quoted, ["entity_id", "value"]).select(
        "entity_id", "doc_id", "value", F.concat(F.lit('"'), F.col("value"), F.lit('"')).alias("quoted")).distinct()


def descriptor_variants(slots: DataFrame, extra_values: DataFrame | None = None) -> DataFrame:
    """Each non-descriptor slot value ``v`` plus ``v d`` and ``d v`` for each descriptor ``d`` not already in it."""
    vals = slots.filter(~F.col("is_descriptor")).select(
        "entity_id", "doc_id", "raw_name", "slot_name", F.explode("values").alias("value"))
    if extra_values is not None:
        vals = vals.unionByName(extra_values.select("entity_id", "doc_id", "raw_name", "slot_name", "value"))
    descr = slots.filter("is_descriptor").select("entity_id", F.explode("values").alias("d")).distinct()
    j = vals.join(descr, "entity_id", "left")
    contained = F.instr(F.concat(F.lit(" "), F.col("value"), F.lit(" ")),
                        F.concat(F.lit(" "), F.col("d"), F.lit(" "))) > 0
    variants = F.when(F.col("d").isNull() | contained, F.array("value")).otherwise(
        F.array("value", F.concat_ws(" ", "value", "d"), F.concat_ws(" ", "d", "value")))
    return j.select("entity_id", "doc_id", "raw_name", "slot_name", F.explode(variants).alias("variant")).distinct()


def _product(arrays: list[F.Column]) -> F.Column:
    """All space-joined combinations, one element from each array, in order."""
    def joiner(right: F.Column):
        return lambda x: F.transform(right, lambda y: F.concat_ws(" ", x, y))

    out = arrays[0]
    for nxt in arrays[1:]:
        out = F.flatten(F.transform(out, joiner(nxt)))
    return out


def person_name_variants(slots: DataFrame, resolved: DataFrame) -> DataFrame:
    """Accepted name forms of person entities from first, last, patronymic and nickname values."""
    per = resolved.filter(F.col("tag") == "per").select("entity_id")
    parts = slots.join(per, "entity_id").filter(F.col("slot_name").isin(*PERSON_NAME_PARTS.values()))
    g = parts.groupBy("entity_id", "doc_id").agg(*[
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("slot_name") == name, F.col("values"))
                                                  .otherwise(F.array().cast("array<string>"))))).alias(key)
        for key, name in PERSON_NAME_PARTS.items()
    ])
    forms = F.concat(*[_product([F.col(ch) for ch in pat]) for pat in PERSON_NAME_PATTERNS])
    return g.select("entity_id", "doc_id", F.explode(forms).alias("variant")).distinct()


# Largest edit limit in use, and the segment count for a string of a given length:
# a string of 7 or more characters may meet a partner long enough for limit 2.
SHIFT = MAX_EDITS


def _n_segments(length: str) -> str:
    return f"IF({length} >= 7, 3, 2)"


def _segments(value: str) -> F.Column:
    """The string cut into 2 or 3 near-equal segments: (length, index, text)."""
    n = _n_segments(f"length({value})")
    return F.expr(
        f"transform(sequence(0, {n} - 1), i -> named_struct("
        f"'la', length({value}), 'si', i, "
        f"'seg', substring({value}, (i * length({value})) div {n} + 1, "
        f"((i + 1) * length({value})) div {n} - (i * length({value})) div {n})))"
    )


def _probes(value: str) -> F.Column:
    """Substrings of ``value`` where a segment of any partner within the limit could sit.

    For every partner length within the limit, every segment of that length's
    split and every shift up to the limit, the substring at that place is a probe.
    """
    n = _n_segments("L")
    st = f"((i * L) div {n})"
    ln = f"(((i + 1) * L) div {n} - {st})"
    return F.expr(
        f"array_distinct(flatten(transform(sequence(greatest(length({value}) - {SHIFT}, 0), length({value}) + {SHIFT}), "
        f"L -> flatten(transform(sequence(0, {n} - 1), i -> transform("
        f"filter(sequence(-{SHIFT}, {SHIFT}), d -> {st} + d >= 0 AND {st} + d + {ln} <= length({value})), "
        f"d -> named_struct('la', L, 'si', i, 'seg', substring({value}, {st} + d + 1, {ln}))))))))"
    )


def fuzzy_pairs(left: DataFrame, right: DataFrame, keys: list[str], lval: str, rval: str,
                probe: str = "left") -> DataFrame:
    """Rows of ``left`` and ``right`` agreeing on ``keys`` whose values are fuzzy-equal.

    Candidates come from segment blocking: each left value is cut into 2 or 3
    segments (more than the edit limit), so a partner within the limit holds one
    segment unchanged, shifted by at most the limit.  Each right value emits the
    substrings at every such place (a fixed number per value, whatever its length),
    and the equi-join on keys plus (length, segment index, text) finds every
    qualifying pair.  The bounded edit distance then checks each candidate.
    ``probe`` names the side that emits probes; it should be the smaller one (the
    relation is symmetric, so either choice finds the same pairs).
    """
    def blocks(rows: DataFrame, value: str, side: str) -> DataFrame:
        cut = _probes(f"`{value}`") if side == probe else _segments(f"`{value}`")
        return rows.select(*keys, value).distinct().select("*", F.inline(cut))

    # rows that repeat a value, as the answers of many systems do, are compared once
    found = blocks(left, lval, "left").join(blocks(right, rval, "right"), [*keys, "la", "si", "seg"]).select(
        *keys, lval, rval).distinct().withColumn("distance", bounded_distance(F.col(lval), F.col(rval))).filter(
        (F.col("distance") >= 0) & (F.col("distance") <= edit_limit(F.col(lval), F.col(rval))))
    return left.distinct().join(found, [*keys, lval]).join(right.distinct(), [*keys, rval])
