"""Gold facts: argument parsing, accepted strings, easy/hard selection, candidates.

A fact is a typed relation with role arguments.  A gold argument accepts several
strings: the names of the entity it refers to, the text of a span (plus the
dictionary form of a job title), or a literal.  Modality and difficulty are not
scored arguments; they turn into flags that decide which facts count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glossator.functions.text import light_normalize

# Fact types that are scored (lower case); isPartOf is loaded but not scored.
SCORED_FACT_TYPES = ("occupation", "ownership", "meeting", "deal")
# Auxiliary roles: modality, difficulty and phase.
MODALITY, DIFFICULTY, PHASE = "модальность", "сложность", "фаза"
AUXILIARY_ROLES = (MODALITY, DIFFICULTY, PHASE)
# Modality values that make a fact non-actual, and the difficulty value that makes it hard.
NON_ACTUAL_MODALITIES = ("возможность", "будущее", "отрицание")
HARD_DIFFICULTY = "повышенная"
# Argument weights; every other role weighs 1.
ARG_WEIGHTS = {"position": 0.5, PHASE: 0.5}
# Older role name and its current form.
ROLE_RENAMES = {"job": "position"}


def role_name(c: F.Column) -> F.Column:
    r = F.lower(F.trim(c))
    for old, new in ROLE_RENAMES.items():
        r = F.when(r == old, F.lit(new)).otherwise(r)
    return r


def arg_weight(role: F.Column) -> F.Column:
    expr = None
    for r, w in ARG_WEIGHTS.items():
        expr = F.when(role == r, F.lit(w)) if expr is None else expr.when(role == r, F.lit(w))
    return expr.otherwise(F.lit(1.0))


def fact_arguments(facts: DataFrame, keys=("fact_id", "doc_id", "label")) -> DataFrame:
    """One row per argument alternative: role, kind (entity, span, string), ref id, value.

    ``value`` is the text after the ``obj<id>``/``span<id>`` prefix, or the literal,
    lower-cased with ``ё`` as ``е`` and trimmed.
    """
    keys = list(keys)
    args = facts.select(*keys, F.lower(F.trim("type")).alias("tag"), F.posexplode("args").alias("arg_ord", "a"))
    alts = args.select(*keys, "tag", "arg_ord",
                       role_name(F.col("a.role")).alias("role"),
                       F.posexplode(F.split(F.coalesce(F.col("a.value"), F.lit("")), "\\|")).alias("alt_ord", "part"))
    part = F.trim(F.col("part"))
    ent = part.rlike("^obj[0-9]+")
    spn = part.rlike("^span[0-9]+")
    ref = F.when(ent, F.regexp_extract(part, "^obj([0-9]+)", 1)).when(spn, F.regexp_extract(part, "^span([0-9]+)", 1))
    rest = F.when(F.instr(part, " ") > 0, F.expr("substr(trim(part), instr(trim(part), ' ') + 1)")).otherwise(F.lit(""))
    return alts.select(
        *keys, "tag", "arg_ord", "alt_ord", "role",
        F.when(ent, F.lit("entity")).when(spn, F.lit("span")).otherwise(F.lit("string")).alias("kind"),
        ref.cast("bigint").alias("ref_id"),
        light_normalize(F.when(ent | spn, rest).otherwise(part)).alias("value"),
    )


def select_facts(facts: DataFrame) -> DataFrame:
    """Per mode (easy, hard): scored-type facts with non-actual/hard flags and a status."""
    a = fact_arguments(facts)
    flags = a.groupBy("fact_id").agg(
        F.bool_or((F.col("role") == MODALITY) & F.col("value").isin(*NON_ACTUAL_MODALITIES)).alias("non_actual"),
        F.bool_or((F.col("role") == DIFFICULTY) & (F.col("value") == HARD_DIFFICULTY)).alias("hard"),
        F.bool_or(F.col("role") == PHASE).alias("has_phase"),
    )
    f = facts.select("fact_id", "doc_id", F.lower(F.trim("type")).alias("tag")).filter(
        F.col("tag").isin(*SCORED_FACT_TYPES)).join(flags, "fact_id", "left").select(
        "fact_id", "doc_id", "tag", F.coalesce("non_actual", F.lit(False)).alias("non_actual"),
        F.coalesce("hard", F.lit(False)).alias("hard"), F.coalesce("has_phase", F.lit(False)).alias("has_phase"))
    easy = f.select(F.lit("easy").alias("mode"), "*", F.when(F.col("hard"), F.lit("ignored"))
                    .otherwise(F.lit("scored")).alias("status"))
    hard = f.filter(~F.col("non_actual")).select(F.lit("hard").alias("mode"), "*", F.lit("scored").alias("status"))
    return easy.unionByName(hard)


def expand_job_titles(args: DataFrame, job_titles: DataFrame) -> DataFrame:
    """Position span values with the dictionary forms of matching job titles.

    Whether the dictionary is small enough to be sent to the arguments is Spark's choice.
    """
    d = job_titles.filter(F.col("lemma").isNotNull()).select(
        F.lower(F.trim("surface")).alias("value"), F.lower(F.trim("lemma")).alias("lemma")).distinct()
    pos = args.filter((F.col("role") == "position") & (F.col("kind") == "span"))
    own = pos.select("fact_id", "arg_ord", "alt_ord", F.col("value").alias("accepted"))
    lem = pos.join(d, "value").select("fact_id", "arg_ord", "alt_ord", F.col("lemma").alias("accepted"))
    return own.unionByName(lem).distinct()


def part_of_links(args: DataFrame) -> DataFrame:
    """Undirected entity pairs related by one isPartOf fact in the same document."""
    p = args.filter((F.col("tag") == "ispartof") & (F.col("kind") == "entity"))
    part = p.filter(F.col("role") == "part").select("fact_id", "doc_id", F.col("ref_id").alias("a"))
    whole = p.filter(F.col("role") == "whole").select("fact_id", "doc_id", F.col("ref_id").alias("b"))
    pairs = part.join(whole, ["fact_id", "doc_id"]).select("doc_id", "a", "b")
    return pairs.unionByName(pairs.select("doc_id", F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def expand_part_of(args: DataFrame, slots: DataFrame) -> DataFrame:
    """Names an occupation's ``where`` may also use: entities one isPartOf fact away."""
    links = part_of_links(args)
    where = args.filter((F.col("tag") == "occupation") & (F.col("role") == "where") & (F.col("kind") == "entity"))
    rel = where.select("fact_id", "doc_id", F.col("ref_id").alias("a")).join(links, ["doc_id", "a"])
    names = slots.filter(F.col("slot_name") == "name").select(
        F.col("entity_id").alias("b"), F.explode("values").alias("name"))
    return rel.join(names, "b").select("fact_id", F.col("b").alias("entity_id"), "name").distinct()
