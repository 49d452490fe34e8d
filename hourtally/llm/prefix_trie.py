"""The trie of conversation beginnings, measured along its Euler tour.

Every distinct sequence of first turns is a node.  The tour enters and leaves each node once;
with the places of these arcs along the tour, what lies below a node is a difference of
running sums.  This shows which beginnings are worth keeping in a cache, and what that saves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourtally.llm.components import saved
from hourtally.llm.list_ranking import list_places
from hourtally.llm.scans import in_order, running_sums

#: Lanes of 64 bits that tell beginnings apart.
_LANES = 4


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns as conv_id, place (from 1), role, text.

    Turns are in the order of ``turn``, nulls first, and of role and text where that repeats;
    repeated rows are turns of their own.  Null roles and texts are empty.  Rows without a
    conv_id are left out.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.lit(1).alias("one"))
    ordered = in_order(rows, ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"], ["conv_id", "role", "text", "one"])
    return running_sums(ordered, "conv_id", ["one"]).select("conv_id", F.col("after")[0].alias("place"), "role", "text", "part")


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's beginnings of 0, 1, ... turns: conv_id, depth, prefix, parent, chars.

    ``prefix`` sums hashes of the turns and their places, so equal beginnings have equal ones.
    """
    turn = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    lanes = {f"lane{n}": F.xxhash64(F.lit(n), "turn", "place") for n in range(_LANES)}
    hashed = numbered_turns(turns).select("conv_id", "place", "part", F.length("text").alias("chars"), turn.alias("turn"))
    hashed = saved(hashed.withColumns(lanes).drop("turn"))
    own = running_sums(hashed, "conv_id", list(lanes)).select(
        "conv_id", F.col("place").alias("depth"), F.col("after").alias("prefix"), F.col("before").alias("parent"), "chars")
    named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
    start = F.array_repeat(F.lit(0).cast("long"), _LANES)
    roots = hashed.select("conv_id").union(named).distinct().select("conv_id", F.lit(0).cast("long"), start, F.lit(None), F.lit(0))
    return saved(own.union(roots))


def _tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """The Euler tour's links (item, next); node n is entered by item 2n and left by 2n + 1."""
    enter, leave = (lambda node: F.col(node) * 2), (lambda node: F.col(node) * 2 + 1)
    siblings = in_order(nodes.where("parent is not null").select("parent", "node", F.lit(0).alias("all"), F.lit(1).alias("one")), ["parent", "node"],
                        ["parent", "node", "all", "one"])
    siblings = saved(running_sums(siblings, "all", ["one"]).select("parent", "node", F.col("after")[0].alias("place")))
    after = siblings.select((F.col("place") - 1).alias("place"), F.col("parent").alias("next_parent"), F.col("node").alias("next"))
    link = lambda item, following: F.struct(item.alias("item"), following.alias("next"))
    both = F.when(F.col("parent") == F.col("next_parent"), F.array(link(leave("node"), enter("next")))).otherwise(
        F.array(link(leave("node"), leave("parent")), link(enter("next_parent"), enter("next"))))
    between = siblings.join(after, "place", "full").select(F.inline(both)).where("item is not null")
    leaves = nodes.join(children, "node", "left_anti").select(enter("node"), leave("node"))
    end = nodes.where("parent is null").select(leave("node"), F.lit(None))
    return between.union(leaves).union(end)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4096, few: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations' beginnings, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text, read as ``numbered_turns`` says;
    ``conversations`` (conv_id) may name further ones without turns.  A node is named by the
    smallest conversation in it and its number of turns.  Nodes: conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves (childless nodes below it or itself) and
    saved_chars, the code points that need not be read again if each node below it, itself
    included, is read once.  Ends: member, conv_id, depth.  Without conversations there are
    no nodes.  ``block`` and ``few`` are those of ``list_places``.
    """
    own = _beginnings(turns, turns.select("conv_id").limit(0) if conversations is None else conversations)
    grouped = own.groupBy("prefix", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("parent").alias("above"), F.max("chars").alias("chars"))
    names = ["conv_id", "depth", "prefix", "above", "n_convs", "chars"]
    ordered = in_order(grouped.select(*names, F.lit(0).alias("all"), F.lit(1).alias("one")), ["conv_id", "depth"], [*names, "all", "one"])
    numbered = saved(running_sums(ordered, "all", ["one"]).select(*names, F.col("before")[0].alias("node")))
    parents = numbered.select(F.col("prefix").alias("above"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = saved(numbered.join(parents, ["above", "depth"], "left").drop("above", "prefix"))
    children = saved(nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")))

    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    places = list_places(_tour(nodes, children), block, few).select((F.floor(F.col("item") / 2)).alias("node"), (F.col("item") % 2 == 0).alias("enters"), "place")
    sizes = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    weight = lambda name: F.when(F.col("enters"), F.col(name)).otherwise(0).alias(name)
    arcs = places.join(sizes, "node").select("node", "place", weight("leaf"), weight("saved"), F.lit(0).alias("all"))
    sums = running_sums(in_order(arcs, ["place"], ["node", "leaf", "saved", "all"]), "all", ["leaf", "saved"])
    below = lambda n: F.max(F.col("after")[n]) - F.min(F.col("before")[n])
    measured = nodes.join(sums.groupBy("node").agg(below(0).alias("n_leaves"), below(1).alias("saved_chars")), "node")
    last = own.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct("depth", "prefix")).alias("end")).select("member", "end.*")
    ends = last.join(numbered.select("prefix", "depth", "conv_id"), ["prefix", "depth"]).select("member", "conv_id", "depth")
    return measured.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"), ends
