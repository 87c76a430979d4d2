"""Similarity join of documents on word shingles, with adaptive multi-match prefixes.

Two sets with a Jaccard similarity of ``t`` share at least one of their first
``size - ceil(t * size) + 1`` shingles under any common order, and at least ``m`` when both
prefixes are ``m - 1`` shingles longer.  The order here is by hash, with frequent shingles last, so
shared boilerplate seldom enters a prefix.  A document whose prefix would still meet many others is
given a longer one, and pairs need as many common prefix shingles as the shorter extension allows.

Documents with equal sets are joined once, as a class.  Every shared shingle first links its
most central class with the others; groups of near copies collapse there, without listing all their
pairs.  Groups still apart are then linked with the nearest other one in the lists of their shingles,
until that finds no more links.  Only what is apart after that is compared in full.  Each
pair must first pass an exact bound from small parity bitmaps, and then have enough common shingles
in the longer prefixes.  Only the sets of pairs that pass both are fetched and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.llm.hashing import shingles
from tablewash.llm.rows import KEY, components, flat, in_slices, keyed, numbers, store

FREQUENT_PLACES = 64
LIST_PART = 4096
SKETCH_BYTES = 64
FREQUENT_SHARE = 10_000  # a shingle in one of so many documents is frequent at any size


def _needed(size: int, percent: int) -> int:
    """Fewest shingles that a set shares with one at least that similar."""
    return -(-percent * size // 100)


class Prefixes:
    """Prefix order and adaptive prefix lengths under a table of frequent shingles."""

    def __init__(self, frequent: np.ndarray, places: np.ndarray, percent: int):
        self.frequent, self.places, self.percent = frequent, places, percent

    def of(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """The prefix of a sorted set, and how many shared shingles it answers for."""
        size = len(tokens)
        if size == 0:
            return tokens, 1
        length = size - _needed(size, self.percent) + 1
        cost, ordered = 0.0, tokens
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, tokens), len(self.frequent) - 1)
            common = self.frequent[at] == tokens
            ordered = np.concatenate((tokens[~common], tokens[common]))
            cost = float(self.places[at[common]][: max(0, length - int((~common).sum()))].sum())
        matches = min(2 + int(np.log2(1 + cost / FREQUENT_PLACES)), _needed(size, self.percent), 12)
        return ordered[: length + max(matches, 1) - 1], max(matches, 1)

    def listed(self, tokens: np.ndarray) -> np.ndarray:
        """The part of the prefix in which similar sets share at least one shingle."""
        prefix, matches = self.of(tokens)
        return prefix[: len(prefix) - matches + 1]


def _repeated_in_task(percent: int):
    """Shingles that several sets of one task have in their plain prefixes, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, seen, held = Prefixes(np.zeros(0, np.uint64), np.zeros(0), percent), set(), []
        for batch in batches:
            values, offsets = flat(batch.column("bytes"))
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                tokens = shingles(values[a:b])
                if (digest := hash(tokens.tobytes())) not in seen:
                    seen.add(digest)
                    held.append(plain.listed(tokens))
        if held:
            token, places = np.unique(np.concatenate(held), return_counts=True)
            several = places > 1
            yield pa.RecordBatch.from_arrays([pa.array(token[several].view(np.int64)), pa.array(places[several].astype(np.int64))], ["token", "places"])

    return run


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, set digest and parity bitmap of each document."""
    for batch in in_slices(batches):
        values, offsets = flat(batch.column("bytes"))
        sets = [shingles(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
        columns = [pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()), pa.array([parity_bitmap(x) for x in sets], pa.binary()),
                   pa.array([parity_bitmap(x, SKETCH_BYTES) for x in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in KEY), batch.column("id"), *columns], [*KEY, "id", "size", "class", "bitmap", "sketch"])


def parity_bitmap(tokens: np.ndarray, size: int | None = None) -> bytes:
    """One bit a bucket: whether it holds an odd number of shingles.

    It has ``size`` bytes, or else about one bucket a shingle.
    """
    if len(tokens) == 0:
        return bytes(size or 0)
    bits = 8 * size if size else max(64, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of how many shingles are in just one of two sets, from their bitmaps."""
    a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    if len(a) != len(b):
        b = np.bitwise_xor.reduce(b.reshape(-1, len(a)), 0)
    return int(np.bitwise_count(a ^ b).sum())


def _postings(prefixes):
    """A row for each prefix shingle; sets that repeat within a task are listed once.

    ``matches`` is how many shared shingles the prefix answers for, and 0 in its extension.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in in_slices(batches, 1024):
            values, offsets = flat(batch.column("bytes"))
            lists, handles, matches = [], [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                tokens = shingles(values[a:b])
                handle = hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()[:8]
                if len(tokens) and handle not in seen:
                    seen.add(handle)
                    prefix, needed = prefixes.value.of(tokens)
                    lists.append(prefix)
                    handles.append(int.from_bytes(handle, "big", signed=True))
                    matches.append(np.where(np.arange(len(prefix), 0, -1) >= needed, needed, 0))
            if lists:
                columns = [np.concatenate(lists).view(np.int64), np.repeat(np.array(handles, np.int64), [len(x) for x in lists]),
                           np.concatenate(matches).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "handle", "matches"])

    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a partition that holds all postings of its shingles, those with several sets.

    ``places`` is how many of those sets have the shingle before the extension of their prefix.
    """
    held = [[numbers(b.column(c)) for c in ("token", "handle", "matches")] for b in batches]
    if not held:
        return
    token, handle, matches = (np.concatenate(x) for x in zip(*held, strict=True))
    order = np.lexsort((handle, token))
    token, handle, matches = token[order], handle[order], matches[order]
    new = np.concatenate(([True], (token[1:] != token[:-1]) | (handle[1:] != handle[:-1])))[: len(token)]
    token, handle, matches = token[new], handle[new], matches[new]
    _, place, sets = np.unique(token, return_inverse=True, return_counts=True)
    places = np.bincount(place, matches > 0).astype(np.int64)[place]
    several = sets[place] > 1
    columns = [pa.array(x[several]) for x in (token, handle, matches, places)]
    yield from pa.Table.from_arrays(columns, ["token", "handle", "matches", "places"]).to_batches(1 << 16)


def _close(percent: int):
    """Whether two sets can reach the similarity, by their sizes and bitmaps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = zip(*(batch.column(c).to_pylist() for c in ("size_a", "size_b", "bitmap_a", "bitmap_b")), strict=True)
            # with D shingles in just one set: shared = (sizes - D) / 2, all = (sizes + D) / 2
            keep = [100 * (m + n - d) >= percent * (m + n + d) for m, n, x, y in sizes for d in (least_difference(x, y),)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _apart_but_close(percent: int, nearest: bool):
    """Pairs of one list whose sets can reach the similarity and are in different groups so far.

    Each step compares all rows of the partition with those a fixed distance further on.  With
    ``nearest``, each group gets only its most similar pair, by the sketches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        order = np.argsort(numbers(rows.column("list")), kind="stable")
        group, size, part = (numbers(rows.column(c))[order] for c in ("list", "size", "part"))
        whole = part == numbers(rows.column("other"))[order]
        names, name = np.unique(np.array(rows.column("class").to_pylist(), object)[order], return_inverse=True)
        component = np.unique(np.array(rows.column("component").to_pylist(), object)[order], return_inverse=True)[1]
        least, closest = np.full(len(group), np.inf), np.zeros((len(group), 2), np.int64)
        sketch = flat(rows.column("sketch"))[0].reshape(-1, SKETCH_BYTES).view(np.uint64)[order]
        found, here, step = [], np.arange(len(group)), 0
        while len(here):
            step += 1
            here = here[: np.searchsorted(here, len(group) - step)]
            here = here[group[here] == group[here + step]]
            a, b = here, here + step
            fit = (component[a] != component[b]) & (whole[a] | (part[a] != part[b]))
            fit &= 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
            a, b = a[fit], b[fit]
            differ = np.bitwise_count(sketch[a] ^ sketch[b]).sum(1, dtype=np.int64)
            total = size[a] + size[b]
            close = 100 * (total - differ) >= percent * (total + differ)
            pairs, unlike = np.sort(np.stack([name[a[close]], name[b[close]]], 1), 1), (differ / total)[close]
            if not nearest:
                found.append(pairs)
                continue
            for own in (component[a[close]], component[b[close]]):
                np.minimum.at(least, own, unlike)
                first = unlike == least[own]
                closest[own[first]] = pairs[first]
        if nearest:
            found = [closest[least < np.inf]]
        pairs = np.unique(np.concatenate(found), axis=0)
        columns = [pa.array(names[pairs[:, k]], pa.binary()) for k in (0, 1)]
        yield from pa.Table.from_arrays(columns, ["a", "b"]).to_batches(1 << 16)

    return run


def _token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        values, offsets = flat(batch.column("bytes"))
        tokens = [shingles(values[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("class"), pa.array(tokens, pa.binary())], ["class", "tokens"])


def _linked(percent: int):
    """Pairs with enough common shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1024):
            keep = []
            for x, y in zip(batch.column("tokens_a").to_pylist(), batch.column("tokens_b").to_pylist(), strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` in the hundred.

    Sets hold the distinct runs of five words, A-Z as a-z; a text with fewer words has its whole
    sequence as its only member.  Returns one row per document: the row key, ``id``, ``size`` of
    its set, ``component``, the smallest id reachable by links, and ``group``, which tells groups
    apart whatever their ids.  A text without words (NULL, empty, blank) is linked with nothing, is
    its own component and has no ``group``.  Repeated ids stay separate rows.
    """
    spark, job = docs.sparkSession, "ngram_join"
    source = keyed(docs, id_col, text_col)
    repeated = source.select("bytes").mapInArrow(_repeated_in_task(percent), "token long, places long")
    least = max(FREQUENT_PLACES, docs.count() // FREQUENT_SHARE)
    # at most FREQUENT_SHARE times the mean set size, however large the table is
    frequent = repeated.groupBy("token").agg(F.sum("places").alias("places")).where(F.col("places") >= least).toPandas()
    token = frequent["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(token)
    prefixes = spark.sparkContext.broadcast(Prefixes(token[order], frequent["places"].to_numpy()[order], percent))

    described = store(source.mapInArrow(_describe, "key_hi long, key_lo long, id " + source.schema["id"].dataType.simpleString()
                                        + ", size long, class binary, bitmap binary, sketch binary"), job)
    classes = store(described.where("class is not null").groupBy("class")
                    .agg(F.min(F.struct(*KEY)).alias("owner"), F.min("size").alias("size"), F.min("bitmap").alias("bitmap"), F.min("sketch").alias("sketch"),
                         F.min("id").alias("smallest"))
                    .withColumn("handle", F.conv(F.hex(F.substring("class", 1, 8)), 16, -10).cast("long")), job)
    postings = source.select("bytes").mapInArrow(_postings(prefixes), "token long, handle long, matches int")
    shared = postings.repartition("token").mapInArrow(_shared, "token long, handle long, matches int, places long")
    shared = store(shared.join(classes.select("handle", "class", "size"), "handle").drop("handle"), job)
    lists = shared.where("matches > 0 AND places > 1").drop("matches")

    def enough_matches(pairs: DataFrame) -> DataFrame:
        """The pairs with as many common shingles in their longer prefixes as the shorter extension allows."""
        ends = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        prefix = store(shared.join(ends, "class").groupBy("class").agg(F.collect_list("token").alias("prefix"), F.max("matches").alias("matches")), job)
        for end in ("a", "b"):
            pairs = pairs.join(prefix.toDF(end, f"prefix_{end}", f"matches_{end}"), end)
        return pairs.where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("matches_a", "matches_b")).select("a", "b")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough."""
        facts = classes.select("class", "size", "bitmap")
        for end in ("a", "b"):
            pairs = pairs.join(facts.toDF(end, f"size_{end}", f"bitmap_{end}"), end)
        pairs = store(pairs.mapInArrow(_close(percent), "a binary, b binary"), job)
        pairs = store(enough_matches(pairs), job)
        ends = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
        owners = classes.join(ends, "class").select("class", "owner.*")
        texts = source.drop("id").join(owners.hint("shuffle_hash"), KEY)
        sets = store(texts.select("class", "bytes").mapInArrow(_token_sets, "class binary, tokens binary").dropDuplicates(["class"]), job)
        for end in ("a", "b"):
            pairs = pairs.join(sets.toDF(end, f"tokens_{end}"), end)
        return store(pairs.mapInArrow(_linked(percent), "a binary, b binary"), job)

    sizes_fit = f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"
    # the class that meets most others is likely in the middle of its near copies
    central = lists.join(lists.groupBy("class").agg(F.sum("places").alias("met")), "class")
    first = central.groupBy("token").agg(F.max(F.struct("met", "class", "size")).alias("first"))
    nearest = (lists.join(first, "token").select(F.col("first.class").alias("a"), F.col("class").alias("b"),
                                                 F.col("first.size").alias("size_a"), F.col("size").alias("size_b"))
               .where("a <> b").where(sizes_fit).select("a", "b").distinct())
    links = verified(nearest)

    def lists_apart(groups: DataFrame) -> DataFrame:
        """The lists that hold several groups, in parts; each pair of parts is compared in a task of its own."""
        placed = (lists.join(groups.withColumnRenamed("node", "class"), "class", "left")
                  .withColumn("component", F.coalesce("component", "class")))
        apart = placed.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("token")
        placed = store(placed.join(apart, "token"), job)
        parts = placed.groupBy("token").agg(F.ceil(F.count("*") / LIST_PART).cast("int").alias("parts"))
        dealt = (placed.join(parts, "token").join(classes.select("class", "sketch"), "class")
                 .withColumn("part", F.pmod(F.hash("class"), "parts")).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))))
        return dealt.select(F.xxhash64("token", F.least("part", "other"), F.greatest("part", "other")).alias("list"),
                            "part", "other", "class", "size", "component", "sketch").repartition("list")

    while True:
        groups = components(links, job)
        apart = lists_apart(groups)
        found = verified(apart.mapInArrow(_apart_but_close(percent, True), "a binary, b binary").distinct())
        if found.isEmpty():
            break
        links = links.union(found)
    rest = apart.mapInArrow(_apart_but_close(percent, False), "a binary, b binary").distinct()
    last = verified(rest)
    if not last.isEmpty():
        groups = components(links.union(last), job)
    groups = groups.withColumnRenamed("node", "class")

    # groups are settled between classes, so that each document is joined only once
    grouped = classes.select("class", "smallest").join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("smallest"))
    grouped = grouped.select("class", "component").join(smallest, "component").select("class", F.col("component").alias("group"), "smallest")
    return (described.select(*KEY, "id", "size", "class").join(grouped, "class", "left")
            .select(*KEY, "id", "size", F.coalesce("smallest", "id").alias("component"), "group"))
