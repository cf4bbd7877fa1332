"""Prefix tree of conversations: which openings they share, and what encoding each opening once would save.

Every turn gets a 128-bit digest with its place; the exclusive or of a conversation's first
d digests names its opening of d turns.  Conversations are first grouped by the digests at
the ends of blocks of ``BLOCK`` turns.  Only where several blocks follow the same opening are
the turns inside compared, to find where they part; other blocks are taken over as they are.

A node belongs to its smallest conversation, so the nodes of one conversation form a chain
and what lies below a node is the sum, over its members, of what they own.  That needs two
groupings, however deep the tree is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glossator.operators.sequence import rank_within
from glossator.session import materialize

BLOCK = 4
_PAGE = 4096
_ENDS_PER_CHUNK = 1024
_KEY = ["depth", "a", "b"]


def _before(rows: DataFrame, values: list[str], total: Callable[[str], Column]) -> DataFrame:
    """Add ``<value>_before``: each value totalled over the conversation's rows of smaller depth.

    Goes page by page, so a very long conversation is spread over many tasks.
    """
    above = Window.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("page", F.floor(F.col("depth") / _PAGE))
    pages = rows.groupBy("conv_id", "page").agg(*(total(v).alias(v) for v in values)).select("conv_id", "page", *(
        F.coalesce(total(v).over(above.partitionBy("conv_id").orderBy("page")), F.lit(0)).alias(f"{v}_base") for v in values)).where("page > 0")
    rows = rows.join(pages, ["conv_id", "page"], "left")
    own = above.partitionBy("conv_id", "page").orderBy("depth")
    join = F.bit_xor if total is F.bit_xor else F.sum

    def both(v: str) -> Column:
        base, here = F.coalesce(f"{v}_base", F.lit(0)), F.coalesce(join(v).over(own), F.lit(0))
        return base.bitwiseXOR(here) if join is F.bit_xor else base + here

    return rows.withColumns({f"{v}_before": both(v) for v in values}).drop("page", *(f"{v}_base" for v in values))


def openings(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``blocks`` of its turns: arrays of up to ``BLOCK`` openings (``depth, a, b``) with parent and text length."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    ranked = rank_within(turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text")),
                         ["conv_id"], ["turn", "role", "text"], "depth")
    digests = ranked.select("conv_id", (F.col("depth") + 1).alias("depth"), F.length("text").cast("long").alias("chars"),
                            *(F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"turn_{seed}") for seed in "ab"))
    named = _before(digests, ["turn_a", "turn_b"], F.bit_xor)
    opening = F.struct("depth", *(F.col(f"turn_{s}").bitwiseXOR(F.col(f"turn_{s}_before")).alias(s) for s in "ab"),
                       F.col("turn_a_before").alias("parent_a"), F.col("turn_b_before").alias("parent_b"), "chars")
    return named.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(opening)).alias("nodes"))


def merged_nodes(blocks: DataFrame, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """One row per distinct opening with the named columns of ``blocks`` totalled over its conversations."""
    first, last = F.col("nodes")[0], F.element_at("nodes", -1)
    before = F.struct((first["depth"] - 1).alias("depth"), first["parent_a"].alias("a"), first["parent_b"].alias("b"))
    grouped = materialize(blocks.groupBy(before.alias("before"), F.struct(*(last[k].alias(k) for k in _KEY)).alias("end")).agg(
        F.any_value("nodes").alias("nodes"), *(f(c).alias(c) for c, f in totals.items())), "trie-blocks")
    # the first blocks all follow the empty opening
    starts, later = grouped.where("before.depth = 0"), grouped.where("before.depth > 0")
    forks = later.groupBy("before").count().where("count > 1")
    parting = starts.unionByName(later.join(forks, "before", "left_semi"))
    turns = [df.select(F.explode("nodes").alias("node"), *totals).select("node.*", *totals) for df in (parting, later.join(forks, "before", "left_anti"))]
    return turns[0].groupBy(*_KEY, "parent_a", "parent_b", "chars").agg(*(f(c).alias(c) for c, f in totals.items())).unionByName(turns[1])


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` values in ascending order, joined by commas.

    The ids are joined in chunks, and one task reads the chunks of a node in order, so
    memory stays bounded however many conversations end at a node.
    """
    chunks = ends.groupBy(*_KEY, F.floor(F.col("conv_id") / _ENDS_PER_CHUNK).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c] for c in [*_KEY, "ids"])):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append([*node, state.hexdigest()])
                node, state = key, sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*_KEY, "ends_sha256"])
        if node:
            yield pd.DataFrame([[*node, state.hexdigest()]], columns=[*_KEY, "ends_sha256"])

    return chunks.repartition(*_KEY).sortWithinPartitions(*_KEY, "chunk").select(*_KEY, "ids").mapInPandas(
        digest, "depth int, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves``, ``saved_tokens`` (code points of turns that members repeat, over
    the subtree) and ``ends_sha256`` (of the ids of conversations that end here).  ``conversations``
    lists all ``conv_id``, for those without a turn.

    Turns are ordered by ``turn``, nulls first, equal ones by role and text; a null role or text
    is empty, and a repeated row is a turn of its own.  Turns without a ``conv_id`` belong to no
    conversation and are left out.  Without any conversation there are no rows.
    """
    blocks = materialize(openings(turns), "trie-openings")
    all_ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))
    last = blocks.select("conv_id", F.element_at("nodes", -1).alias("end")).groupBy("conv_id").agg(F.max("end").alias("end"))
    ends = materialize(all_ids.where("conv_id is not null").distinct().join(last, "conv_id", "left").select(
        "conv_id", *(F.coalesce(F.col("end")[k], F.lit(0).cast("int" if k == "depth" else "long")).alias(k) for k in _KEY)), "trie-ends")
    smallest, members = ends.agg(F.min("conv_id"), F.count("*")).first()

    zero = {c: F.lit(0).cast("long") for c in ("a", "b", "parent_a", "parent_b", "chars")}
    root = ends.sparkSession.range(1 if members else 0).select(F.lit(0).alias("depth"), *(v.alias(c) for c, v in zero.items()))
    nodes = merged_nodes(blocks.withColumn("n_convs", F.lit(1).cast("long")), {"n_convs": F.sum, "conv_id": F.min}).unionByName(
        root.withColumns({"n_convs": F.lit(members), "conv_id": F.lit(smallest).cast("long")}))
    nodes = materialize(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, _KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).withColumns({
        "leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("chars")}), "trie-nodes")

    owned = nodes.groupBy("conv_id").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    below = merged_nodes(blocks.join(owned, "conv_id", "left").na.fill(0, ["n_leaves", "saved_tokens"]), {"n_leaves": F.sum, "saved_tokens": F.sum})
    below = below.select(*_KEY, "n_leaves", "saved_tokens").unionByName(root.select(*_KEY).join(
        F.broadcast(owned.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))), F.lit(True)))
    # the owner's nodes above this one are not below it
    below = _before(nodes, ["saved"], F.sum).join(below, _KEY).withColumn("saved_tokens", F.col("saved_tokens") - F.col("saved_before"))

    owners = nodes.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                                            F.col("conv_id").alias("parent_conv_id"))
    placed = below.where("depth > 1").join(owners, ["depth", "parent_a", "parent_b"]).unionByName(
        below.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest)).cast("long")))
    return placed.join(id_digests(ends), _KEY, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
