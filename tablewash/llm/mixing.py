"""Mixing sources to target weights, in shards that each hold a fair draw of every source.

Every source is a stream of its documents in hashed order, repeated as often as its target asks for
and cut into blocks of words.  A splitting tree deals the blocks out to shards: each node halves its
shards and draws how many blocks of each source go to the left half, as if the blocks had been
shuffled (a multivariate hypergeometric draw), so all quotas stay exact.  The shards then take
disjoint blocks from a permutation of each stream and shuffle what they got.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.llm.rows import store
from tablewash.operators.running import in_pieces, running

JOB = "mixing"
WORD = r"[^\x20\x09-\x0D]+"
STRIDE = 10**18 + 9  # a prime, so it shares no factor with a smaller number of blocks
PART = "struct<source_number:int,blocks_of_source:bigint,first_block:bigint,blocks:bigint>"


@dataclass(frozen=True)
class Mix:
    """``documents`` with their place in their source's stream, and the ``pieces`` that the mix takes.

    ``documents``: ``id``, ``source``, ``source_number``, ``size`` (words), ``source_size``,
    ``target`` (words of the source in the mix) and ``offset`` (words before it in its source).
    ``pieces``: words ``start`` to ``stop`` of the document at ``offset``, with the ``shard`` and the
    ``place`` there.  ``round`` counts how often the source has been gone through before.
    """

    documents: DataFrame
    pieces: DataFrame


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def hypergeometric(chance: Column, whole: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``marked`` balls are among ``drawn`` ones out of ``whole``, for a uniform ``chance``.

    The distribution is summed from its lower end, each probability from the one before.  Values more
    than ten standard deviations from the mean, which no chance of a double can reach, are left out.
    """
    share = marked / F.greatest(whole, F.lit(1))
    mean = drawn * share
    reach = 10 * F.sqrt(mean * (1 - share) * (whole - drawn) / F.greatest(whole - 1, F.lit(1))) + 1
    low = F.greatest(F.lit(0), drawn - (whole - marked), F.floor(mean - reach))
    high = F.least(marked, drawn, F.ceil(mean + reach))

    def invert(ends: Column) -> Column:
        low, high = ends["low"], ends["high"]
        steps = F.when(high > low, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))

        def further(state: Column, x: Column) -> Column:
            up = (marked - x).cast("double") * (drawn - x) / ((x + 1).cast("double") * (whole - marked - drawn + x + 1))
            return state["weight"] * up

        one = F.lit(1.0)
        total = F.aggregate(steps, F.struct(one.alias("weight"), one.alias("sum")),
                            lambda s, x: _bound(further(s, x), lambda w: F.struct(w.alias("weight"), (s["sum"] + w).alias("sum"))), lambda s: s["sum"])

        def found(total: Column) -> Column:
            begin = F.struct(one.alias("weight"), one.alias("sum"), low.alias("found"))
            return F.aggregate(steps, begin, lambda s, x: _bound(further(s, x), lambda w: F.struct(
                w.alias("weight"), (s["sum"] + w).alias("sum"), F.when(s["sum"] < chance * total, x + 1).otherwise(s["found"]).alias("found"))), lambda s: s["found"])

        return _bound(total, found)

    return _bound(F.struct(low.cast("long").alias("low"), high.cast("long").alias("high")), invert)


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Each source's number, size and target.

    ``sizes`` has the columns ``source`` and ``size``.  The sources share the sum of all sizes by
    weight.  A target stops at ``most`` times its source's size, and the others share the rest.  The
    sources that stop are those with the least room for their weight, so one ordered pass finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("source_number") % len(weights) + 1)
    sources = sources.withColumns({"weight": weight, "room": most * F.col("source_size")})
    every = Window.partitionBy(F.lit(0))
    before = every.orderBy(F.col("room") / F.col("weight"), "source_number").rowsBetween(Window.unboundedPreceding, -1)
    left = [F.sum(total).over(every) - F.coalesce(F.sum(used).over(before), F.lit(0)) for total, used in (("source_size", "room"), ("weight", "weight"))]
    sources = sources.withColumn("full", F.col("room").cast("double") * left[1] <= F.col("weight").cast("double") * left[0])
    rest = F.sum("source_size").over(every) - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0)).over(every)
    share = F.col("weight") * rest / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("room")).otherwise(F.least(share, F.col("room"))).cast("double")
    return sources.select("source", "source_number", "source_size", target.alias("target"))


def _halves(blocks: int, shards: int, seed: int) -> Column:
    """Two nodes from one: how the blocks of ``parts`` are drawn for each half of its shards."""
    first, last, parts = F.col("first"), F.col("last"), F.col("parts")
    middle = F.floor((first + last) / 2)
    until = {name: F.floor(end.cast("decimal(20,0)") * blocks / shards).cast("long") for name, end in (("first", first), ("middle", middle), ("last", last))}
    begin = F.struct((until["last"] - until["first"]).alias("whole"), (until["middle"] - until["first"]).alias("drawn"), F.array().cast("array<bigint>").alias("draws"))

    def draw(state: Column, part: Column) -> Column:
        chance = (F.xxhash64(F.lit(seed), first, last, part["source_number"]).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
        return _bound(hypergeometric(chance, state["whole"], part["blocks"], state["drawn"]), lambda x: F.struct(
            (state["whole"] - part["blocks"]).alias("whole"), (state["drawn"] - x).alias("drawn"), F.array_append(state["draws"], x).alias("draws")))

    def half(draws: Column, left: bool) -> Column:
        def cut(part: Column, x: Column) -> Column:
            start, size = (part["first_block"], x) if left else (part["first_block"] + x, part["blocks"] - x)
            return F.struct(part["source_number"].alias("source_number"), part["blocks_of_source"].alias("blocks_of_source"), start.alias("first_block"), size.alias("blocks"))

        ends = (first, middle) if left else (middle, last)
        kept = F.filter(F.zip_with(parts, draws, cut), lambda part: part["blocks"] > 0)
        return F.struct(ends[0].cast("long").alias("first"), ends[1].cast("long").alias("last"), kept.alias("parts"))

    whole = F.array(F.struct(first.alias("first"), last.alias("last"), parts.alias("parts")))
    split = _bound(F.aggregate(parts, begin, draw, lambda state: state["draws"]), lambda draws: F.array(half(draws, True), half(draws, False)))
    return F.when(last - first > 1, split).otherwise(whole)


def shard_quotas(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Disjoint stretches of each source's permuted blocks, by shard.

    ``sources`` has ``source_number`` and ``blocks``.  All shards get the same number of blocks,
    except for one more or less.  A node's quotas are one row, so the sources must fit in a row.
    """
    part = F.struct(F.col("source_number"), F.col("blocks").alias("blocks_of_source"), F.lit(0).cast("long").alias("first_block"), "blocks").cast(PART)
    parts = F.sort_array(F.collect_list(F.when(F.col("blocks") > 0, part)))
    blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    shards = max(1, -(-blocks // shard_blocks))
    nodes = sources.agg(parts.alias("parts")).select(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("last"), "parts")
    for level in range((shards - 1).bit_length()):
        nodes = nodes.select(F.inline(_halves(blocks, shards, seed)))
        if level % 4 == 3:  # spread the nodes, which have multiplied, over tasks
            nodes = store(nodes.repartition("first"), JOB)
    return nodes.select(F.col("first").alias("shard"), F.inline("parts"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: Sequence[int] = (5, 2, 1), most: int = 3,
                block_words: int = 1024, shard_blocks: int = 4096, seed: int = 0) -> Mix:
    """A mix of as many words as ``docs`` has, in which the sources have the shares of ``weights``.

    Sources in code point order, NULL last, take the weights in turn.  No source, and no document, is
    taken more than ``most`` times.  The last block of a source may be shorter and a document may
    be cut at the end of a block, so each source gives its target, rounded to words.  A NULL text
    has no words; documents without words have no piece.  Repeated rows count as often as they
    occur.  The same rows and ``seed`` always give the same mix.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                        F.xxhash64(F.col(id_col), text, F.lit(seed)).alias("hash"))
    order = ["hash", "size"]
    pieces = in_pieces(store(sized, JOB), ["source", *order], JOB)  # stored, as sorting reads its input twice
    targets = source_targets(pieces, weights, most)
    quota = F.round("target").cast("long")
    targets = store(targets.select("*", quota.alias("quota"), F.ceil(quota / block_words).alias("blocks")), JOB)
    laid = running(pieces, ["source"], order, {"end": F.col("size")}).withColumnRenamed("source", "name")
    laid = laid.join(targets, F.col("name").eqNullSafe(F.col("source")))
    laid = store(laid.select("id", "source", "source_number", "size", "source_size", "target", "quota", (F.col("end") - F.col("size")).alias("offset")), JOB)

    quotas = shard_quotas(targets, shard_blocks, seed)
    drawn = quotas.select("shard", "source_number", "blocks_of_source", F.explode(F.expr("sequence(first_block, first_block + blocks - 1)")).alias("rank"))
    turned = (F.col("rank").cast("decimal(19,0)") * (F.lit(STRIDE) % F.col("blocks_of_source")).cast("decimal(19,0)")) % F.col("blocks_of_source")
    drawn = drawn.select("shard", "source_number", turned.cast("long").alias("block"))

    rounds = F.expr("sequence(0L, (quota - offset - 1) div source_size)")
    taken = laid.where("size > 0 AND offset < quota").select("source_number", "offset", "size", "quota", "source_size", F.explode(rounds).alias("round"))
    begin = F.col("round") * F.col("source_size") + F.col("offset")
    taken = taken.select("source_number", "offset", "round", begin.alias("begin"), F.least(begin + F.col("size"), F.col("quota")).alias("end"))
    taken = taken.select("*", F.explode(F.expr(f"sequence(begin div {block_words}, (end - 1) div {block_words})")).alias("block"))
    start = F.greatest("begin", F.col("block") * block_words) - F.col("begin")
    stop = F.least("end", (F.col("block") + 1) * block_words) - F.col("begin")
    parts = taken.select("source_number", "offset", "round", "block", start.alias("start"), stop.alias("stop")).join(drawn, ["source_number", "block"])
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64("source_number", "block", "offset", F.lit(seed)), "source_number", "offset", "round", "start")
    places = F.row_number().over(shuffled).alias("place")
    return Mix(laid.drop("quota"), parts.select("shard", places, "source_number", "offset", "round", "start", "stop"))
