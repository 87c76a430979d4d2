import random

import pytest
from pyspark.sql import functions as F

from tablewash.llm.prefix_tree import list_ranks, prefix_tree

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Nodes of ``{id: [(role, text), ...]}`` as (smallest member, depth, its parent's, members, children, leaves, saved)."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}

    def subtree(node):
        return [node] + [n for child in children[node] for n in subtree(child)]

    saved = {node: (len(convs) - 1) * len(node[-1][1]) if node else 0 for node, convs in members.items()}
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), len(children[node]),
                   sum(not children[n] for n in subtree(node)), sum(saved[n] for n in subtree(node))) for node, convs in members.items())


def nodes(tree):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in tree.nodes.collect())


def test_tree_equals_brute_force(spark):
    """Invented turns: many shared beginnings, one long conversation, one beginning held by a third of all."""
    pick = random.Random(1)
    conversations = {k: [(pick.choice(["user", "assistant"]), pick.choice(["a", "bb", "", "ñandú"])) for _ in range(pick.randint(1, 6))] for k in range(-20, 150)}
    conversations |= {k: [("system", "same"), ("user", "text")] for k in range(200, 290)}
    conversations[300] = [("user", str(k % 3)) for k in range(400)]
    rows = [(conv, turn, role, text) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    conversations |= {500: [], 501: []}
    named = spark.createDataFrame([(k,) for k in conversations], "conv_id long")
    tree = prefix_tree(spark.createDataFrame(rows, TURNS).repartition(7), named)
    assert nodes(tree) == brute_force(conversations)
    whole = {r.conv_id: (r.depth, r.first) for r in tree.ends.withColumnRenamed("conv_id", "id").join(tree.nodes, ["key_hi", "key_lo"])
             .select(F.col("id").alias("conv_id"), "depth", F.col("conv_id").alias("first")).collect()}
    assert whole == {k: (len(turns), min(c for c, other in conversations.items() if other[: len(turns)] == turns)) for k, turns in conversations.items()}


def test_odd_rows(spark):
    """Made-up rows: a missing turn comes first, missing text is empty, repeated rows are repeated turns, rows without an id go."""
    rows = [(1, None, "user", "a"), (1, 0, None, None), (2, 0, "user", "a"), (2, 1, "", ""), (2, 1, "", ""), (None, 0, "user", "a")]
    turns = spark.createDataFrame([(*r, "kept", 7) for r in rows], TURNS + ", parent string, depth int")
    assert nodes(prefix_tree(turns)) == brute_force({1: [("user", "a"), ("", "")], 2: [("user", "a"), ("", ""), ("", "")]})
    assert nodes(prefix_tree(turns.limit(0))) == []
    assert nodes(prefix_tree(turns.limit(0), turns.select("conv_id"))) == [(1, 0, -1, 2, 0, 1, 0)]


@pytest.mark.parametrize("pieces", [1, 5, 1000])
def test_ranks_of_a_shuffled_list(spark, pieces):
    arcs = random.Random(2).sample(range(5000), 1000)
    links = spark.createDataFrame(list(zip(arcs, [*arcs[1:], None], strict=True)), "arc long, next long")
    found = list_ranks(links, F.col("arc") % pieces)
    assert {r.arc: r.rank for r in found.collect()} == {arc: 999 - k for k, arc in enumerate(arcs)}
