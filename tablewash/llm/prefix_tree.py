"""Which beginnings conversations share: a tree of their prefixes, measured along its Euler tour.

Each distinct sequence of first turns is a node.  The tour enters every node before its children and
leaves it after them, so the arcs between a node's entry and its exit are those of its subtree, and
one running total along the tour gives a total for every subtree.  The tour is built as a linked
list of arcs and ranked: tasks first follow the links inside their own piece of it, then pointer
doubling joins up the few links between pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.llm.rows import KEY, numbers, store
from tablewash.operators.running import in_pieces, running

JOB = "prefix_tree"


@dataclass(frozen=True)
class PrefixTree:
    """``nodes``, one row a prefix, and ``ends``, the node (by key) that is a whole conversation.

    ``nodes`` has the key (``key_hi``, ``key_lo``), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id`` (of the root: NULL), ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved``: the characters of repeated last turns in its subtree, itself included.
    """

    nodes: DataFrame
    ends: DataFrame


def _key(*sums: Column) -> list[Column]:
    return [F.xxhash64(*sums, F.lit(k)).alias(name) for k, name in enumerate(KEY)]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its depth, the keys of the prefix that it ends (``key_``) and of the one before it (``up_``).

    A prefix is known by two sums of hashes of its turns, each hashed with its depth.
    """
    exact = "decimal(38,0)"
    order = ["turn", "hash_hi", "hash_lo"]
    pieces = in_pieces(turns, ["conv_id", *order], JOB)
    numbered = store(running(pieces, ["conv_id"], order, {"depth": F.lit(1)}), JOB)
    own = {name: F.xxhash64("depth", "hash_hi", "hash_lo", F.lit(k)).cast("decimal(20,0)") for k, name in enumerate(("one", "two"))}
    summed = running(numbered, ["conv_id"], order, own)
    here = [F.col(name).cast(exact) for name in own]
    before = [(F.col(name) - c).cast(exact) for name, c in own.items()]
    return summed.select("conv_id", "depth", "size", *_key(*here), *(c.alias(f"up_{name}") for c, name in zip(_key(*before), KEY, strict=True)))


def _families(nodes: DataFrame) -> DataFrame:
    """Every node with its parent and its number among the parent's children (0: the parent itself).

    A parent is sorted in front of its children, and a running total hands its numbers on to them,
    so that even a parent of most nodes needs no join.
    """
    child = nodes.where("up_key_hi IS NOT NULL")
    members = (nodes.select(*KEY, F.lit(0).alias("child"), "conv_id", "id", F.col("id").alias("own"), F.col("conv_id").alias("own_conv"))
               .union(child.select("up_key_hi", "up_key_lo", F.lit(1), "conv_id", "id", F.lit(0), F.lit(0))))
    order = ["child", "conv_id"]
    pieces = in_pieces(members, [*KEY, *order], JOB)
    found = running(pieces, KEY, order, {"number": F.col("child"), "parent": F.col("own"), "parent_conv_id": F.col("own_conv")})
    return store(found.select("id", "number", "parent", "parent_conv_id"), JOB)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each arc of one task, the last arc reached without leaving the task, and the steps to it."""
    table = [(numbers(b.column("arc")), b.column("next").fill_null(-1).to_numpy()) for b in batches]
    if not table:
        return
    arc, after = (np.concatenate(column) for column in zip(*table, strict=True))
    order = np.argsort(arc)
    arc, after = arc[order], after[order]
    place = np.minimum(np.searchsorted(arc, after), len(arc) - 1)
    here = arc[place] == after
    to, steps = np.where(here, place, np.arange(len(arc))), here.astype(np.int64)
    while (to[to] != to).any():
        steps, to = steps + steps[to], to[to]
    left = pa.array(after[to], mask=after[to] < 0)
    for start in range(0, len(arc), 1 << 16):
        part = slice(start, start + (1 << 16))
        yield pa.RecordBatch.from_arrays([pa.array(arc[part]), pa.array(arc[to][part]), pa.array(steps[part]), left[part]], ["arc", "last", "steps", "next"])


def list_ranks(links: DataFrame, piece: Column) -> DataFrame:
    """``arc`` and ``rank``: how many arcs follow each arc of one linked list.

    ``links`` has the columns ``arc`` and ``next`` (bigint from 0; NULL after the last arc).
    ``piece`` tells which arcs to follow together in one task; the nearer they lie to each other on
    the list, the fewer links are left to be joined.  The number of joins follows the logarithm of
    the number of those links.
    """
    runs = store(links.repartition(piece).mapInArrow(_follow, "arc long, last long, steps long, next long"), JOB)
    reached = runs.select(F.col("arc").alias("next"), F.col("last").alias("to"), (F.col("steps") + 1).alias("steps"))
    ends = runs.where("arc = last").select("last", "next").join(reached, "next", "left")
    ends = store(ends.select("last", F.coalesce("to", "last").alias("to"), F.coalesce("steps", F.lit(0)).alias("steps"), F.lit(True).alias("moved")), JOB)
    while not ends.where("moved").isEmpty():
        further = ends.select(F.col("last").alias("to"), F.col("to").alias("then"), F.col("steps").alias("more"))
        ends = store(ends.join(further, "to").select("last", F.col("then").alias("to"), (F.col("steps") + F.col("more")).alias("steps"),
                                                     (F.col("then") != F.col("to")).alias("moved")), JOB)
    return runs.join(ends.select("last", F.col("steps").alias("rest")), "last").select("arc", (F.col("steps") + F.col("rest")).alias("rank"))


def _tour(families: DataFrame, parents: DataFrame) -> DataFrame:
    """Arcs with the arc after each: a node is entered at twice its id and left at the number after that."""
    enter = parents.select((2 * F.col("id")).alias("arc"), F.coalesce(2 * F.col("first_child"), 2 * F.col("id") + 1).alias("next"))
    child = families.where("number > 0")
    sibling = child.select("parent", (F.col("number") - 1).alias("number"), F.col("id").alias("sibling"))
    leave = child.join(sibling, ["parent", "number"], "left").select(2 * F.col("id") + 1, F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1))
    root = parents.join(child, "id", "left_anti").select(2 * F.col("id") + 1, F.lit(None).cast("long"))
    return enter.union(leave).union(root)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                text_col: str = "text") -> PrefixTree:
    """The prefixes that conversations share.

    Conversations have whole-number ids, and their turns are taken by ``turn_col``, NULL first.
    ``conversations`` may name further ones, which have no turns; the root counts them too.  A NULL
    role or text is an empty one.  Turns of one number are taken in a fixed order; repeated rows are
    repeated turns.  Rows without an id belong to no conversation and are left out.  Without any
    conversation there is no node.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    said = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.xxhash64(role, text, F.lit(1)).alias("hash_hi"),
        F.xxhash64(role, text, F.lit(2)).alias("hash_lo"), F.char_length(text).alias("size"))
    prefixes = store(_prefixes(said), JOB)
    lengths = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("key")).select("conv_id", "key.*")
    root = _key(*[F.lit(0).cast("decimal(38,0)")] * 2)
    if conversations is not None:
        named = conversations.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).cast("long").alias("conv_id")).distinct()
        lengths = lengths.union(named.join(lengths, "conv_id", "left_anti").select("conv_id", *root))
    ends = store(lengths, JOB)

    above = [F.max(f"up_{name}").alias(f"up_{name}") for name in KEY]
    nodes = prefixes.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("size").alias("size"), *above)
    whole = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    none = F.lit(None).cast("long")
    nodes = nodes.union(whole.select(*root, "conv_id", F.lit(0), "n_convs", F.lit(0), none, none))
    nodes = in_pieces(nodes, ["conv_id", "depth"], JOB).withColumnRenamed("serial", "id")

    families = _families(nodes)
    first = F.max(F.when(F.col("number") == 1, F.col("id"))).alias("first_child")
    parents = store(families.groupBy(F.col("parent").alias("id")).agg(F.max("number").alias("n_children"), first), JOB)
    ranks = list_ranks(_tour(families, parents), F.shiftright("arc", 34))  # ids of one stored piece share their upper bits

    own = nodes.join(parents, "id").select("id", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("repeated"))
    entered = F.col("arc") % 2 == 0
    arcs = ranks.select(F.shiftright("arc", 1).alias("id"), entered.alias("entered"), (-F.col("rank")).alias("place")).join(own, "id")
    arcs = running(in_pieces(arcs, ["place"], JOB), [], ["place"], {name: F.when(F.col("entered"), F.col(c)).otherwise(0) for name, c in (("n_leaves", "leaf"), ("saved", "repeated"))})
    inside = [F.sum(F.when(F.col("entered"), F.col(c) - F.col(name)).otherwise(F.col(name))).alias(name) for name, c in (("n_leaves", "leaf"), ("saved", "repeated"))]
    subtrees = arcs.groupBy("id").agg(*inside)
    parent = families.where("number > 0").select("id", "parent_conv_id")
    found = nodes.join(parents, "id").join(subtrees, "id").join(parent, "id", "left")
    return PrefixTree(found.select(*KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"), ends)
